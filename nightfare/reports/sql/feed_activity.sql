SELECT company_id, date_trunc('week', created_date)::DATE AS week_start, count(*) AS row_count,
    count(DISTINCT (
        considered_date, created_date, hotel_booking_room_type_id, net_room_revenue, no_rooms,
        inventory_rooms, cf_occ, cf_adr_by_room
    )) AS distinct_rows,
    count(*) FILTER (loaded_date - created_date::DATE > 1) AS late_rows,
    max(loaded_date - created_date::DATE)::INT AS max_delay_days
FROM {clean_snapshots}
WHERE company_id IS NOT NULL AND created_date IS NOT NULL
GROUP BY ALL

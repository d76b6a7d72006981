SELECT coalesce(strftime(loaded_date, '%Y-%m'), 'none') AS load_month, outcome,
    count(*) AS row_count, coalesce(sum(no_rooms), 0)::BIGINT AS rooms
FROM (
    SELECT *, CASE
        WHEN company_id IS NULL OR considered_date IS NULL OR created_date IS NULL
            OR loaded_date IS NULL THEN 'missing_key'
        WHEN NOT EXISTS (FROM hotels WHERE hotels.company_id = raw.company_id)
            THEN 'unknown_company'
        WHEN no_rooms < 0 OR inventory_rooms < 0 OR cf_occ < 0 THEN 'negative'
        WHEN row_number() OVER (
            PARTITION BY company_id, considered_date, created_date, hotel_booking_room_type_id,
                net_room_revenue, no_rooms, inventory_rooms, cf_occ, cf_adr_by_room
            ORDER BY loaded_date NULLS LAST
        ) = 1 THEN 'accepted'
        ELSE 'repeat'
    END AS outcome
    FROM {clean_snapshots} raw
)
GROUP BY ALL

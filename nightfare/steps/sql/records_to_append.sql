SELECT * FROM price_history WHERE false
UNION ALL BY NAME
SELECT hotel_id, room_type_id, considered_date AS date_day, price_index, cf_adr_by_room AS adr,
    cf_occ AS current_occupancy, cf_occ_previous_week AS previous_week_occupancy,
    {today} + TIME '06:00:00' AS created_date, 'CALCULATED' AS status,
    coalesce((FROM {highest_version}), 0) + 1 AS version
FROM {dynamic_prices}
JOIN hotels ON id = hotel_id

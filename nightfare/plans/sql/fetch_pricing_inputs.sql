SELECT id AS hotel_id,
    (SELECT count(*) FROM {daily_performance} d WHERE d.hotel_id = id) AS performance_rows,
    (SELECT count(*) FROM {occupancy_pace} d WHERE d.hotel_id = id) AS pace_rows,
    (SELECT count(*) FROM {holiday_adjusted_prices} d WHERE d.hotel_id = id) AS adjusted_rows,
    (SELECT min(considered_date) FROM {daily_performance} d WHERE d.hotel_id = id) AS first_date,
    (SELECT max(considered_date) FROM {daily_performance} d WHERE d.hotel_id = id) AS last_date,
    (FROM {highest_version}) AS max_version
FROM hotels
WHERE room_type_id IS NOT NULL

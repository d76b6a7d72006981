SELECT coalesce(COLUMNS(* EXCLUDE (considered_date)), 0), considered_date
FROM {daily_performance}
WHERE hotel_id IN (SELECT id FROM hotels WHERE room_type_id IS NOT NULL)

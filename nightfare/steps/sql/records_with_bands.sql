SELECT DISTINCT hotel_id, room_type_id, date_day, previous_week_occupancy, current_occupancy, adr,
    price_index, base_price, min_price, max_price
FROM {latest_records}
JOIN (SELECT id AS hotel_id, room_type_id FROM hotels) USING (hotel_id, room_type_id)
JOIN (SELECT *, base_date AS date_day FROM {clean_bands}) USING (room_type_id, date_day)
WHERE room_type_id IN (SELECT id FROM room_types)
    AND date_day >= {today} AND year(date_day) = year({today})

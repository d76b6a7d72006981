SELECT DISTINCT hotel_id, base_date AS considered_date, base_price, min_price, max_price
FROM {clean_bands}
JOIN room_types ON id = room_type_id AND category = 'master_room'

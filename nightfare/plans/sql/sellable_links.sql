SELECT hotel_booking_id AS booking_id, id AS room_type_id
FROM booking_room_types
JOIN room_types ON id = hotel_booking_room_type_id
WHERE coalesce(category, '') != 'no_show'

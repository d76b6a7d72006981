SELECT *
FROM {clean_history} record
SEMI JOIN hotels ON hotels.id = record.hotel_id AND hotels.room_type_id = record.room_type_id

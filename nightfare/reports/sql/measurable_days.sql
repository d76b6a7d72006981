SELECT *
FROM {hotel_days}
WHERE net_room_revenue IS NOT NULL AND no_rooms IS NOT NULL AND inventory_rooms > 0

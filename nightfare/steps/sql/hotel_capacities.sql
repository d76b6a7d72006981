SELECT hotel_id, sum(capacity)::BIGINT AS capacity
FROM room_types
WHERE coalesce(category, '') != 'no_show' AND hotel_id IS NOT NULL
GROUP BY hotel_id

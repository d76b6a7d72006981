SELECT room_type_id, stay_date, hotel_id, capacity, max(taken)::BIGINT AS rooms_booked,
    rooms_booked - capacity AS excess, arg_min(booking_id, taken) AS first_excess_booking
FROM (
    SELECT room_type_id, stay_date, booking_id, sum(night.room_count) OVER (
        PARTITION BY room_type_id, stay_date ORDER BY created_date NULLS LAST, booking_id
    ) AS taken
    FROM {booking_nights} night
    JOIN bookings ON id = booking_id
    WHERE night.room_count > 0
)
JOIN room_types ON id = room_type_id
WHERE taken > capacity
GROUP BY 1, 2, 3, 4

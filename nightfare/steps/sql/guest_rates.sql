SELECT booking_id, total_price, room_count, nights,
    total_price / nullif(room_count * if(nights > 0, nights, 1), 0) AS rate
FROM (SELECT id AS booking_id, room_count, unnest(guest_nights) AS nights FROM bookings)
SEMI JOIN {bookings_that_count} USING (booking_id)
JOIN (
    SELECT hotel_booking_id AS booking_id, sum(total_price) AS total_price
    FROM {clean_charges}
    GROUP BY ALL
) USING (booking_id)

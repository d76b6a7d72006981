-- Every combination of a booking's guests, paid offers, charges and sellable room types.
SELECT booking_id, hotel_id, arrival_date, departure_date,
    total_price / nullif(room_count * if(nights > 0, nights, 1), 0) AS rate
FROM (SELECT *, unnest(range(paid_offers)) FROM {bookings_that_count})
JOIN (SELECT id AS booking_id, room_count, unnest(guest_nights) AS nights FROM bookings)
    USING (booking_id)
JOIN {sellable_links} USING (booking_id)
JOIN {clean_charges} ON hotel_booking_id = booking_id

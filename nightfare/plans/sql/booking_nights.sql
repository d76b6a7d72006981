SELECT booking_id, stay_date, night.hotel_id, room_type_id, room_count,
    count(*) OVER (PARTITION BY booking_id)::INT AS nights, charged / nights AS revenue
FROM {nights_slept} night
JOIN (SELECT booking_id, min(room_type_id) AS room_type_id FROM {sellable_links} GROUP BY ALL)
    USING (booking_id)
JOIN bookings ON id = booking_id
LEFT JOIN (SELECT hotel_booking_id, sum(total_price) AS charged FROM {clean_charges} GROUP BY ALL)
    ON hotel_booking_id = booking_id

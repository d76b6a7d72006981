SELECT booking_id, hotel_id,
    arrival_date + unnest(range(greatest(departure_date - arrival_date, 1)))::INT AS stay_date
FROM {bookings_that_count}
WHERE arrival_date <= departure_date

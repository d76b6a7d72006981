SELECT id AS booking_id, hotel_id, arrival_date, departure_date, count(*)::INT AS paid_offers
FROM bookings, unnest(special_offers) offers (offer)
WHERE hotel_id IS NOT NULL AND status IS DISTINCT FROM 'CANCELED' AND offer != 'Complimentary'
    AND id IN (SELECT booking_id FROM {sellable_links})
GROUP BY ALL

SELECT hotel_id, date_trunc('month', arrival_date)::DATE AS arrival_month,
    count(*) AS booking_count, count(*) FILTER (NOT stands) AS canceled,
    canceled / booking_count AS cancel_rate,
    count(*) FILTER (stands AND list_contains(special_offers, 'Complimentary')) AS complimentary,
    count(*) FILTER (stands AND arrival_date = departure_date) AS same_day,
    avg(departure_date - arrival_date) FILTER (stands) AS mean_nights,
    median(arrival_date - created_date::DATE) FILTER (stands) AS median_lead_days
FROM (SELECT *, status IS DISTINCT FROM 'CANCELED' AS stands FROM bookings)
WHERE hotel_id IS NOT NULL AND arrival_date <= departure_date
GROUP BY 1, 2

SELECT booking_id, hotel_id, arrival_date, departure_date,
    count(*) AS facts, count(rate) AS rated_facts, sum(rate) AS rate_total
FROM {listed_facts}
GROUP BY ALL

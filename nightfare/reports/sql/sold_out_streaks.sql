WITH sold_out AS (
    SELECT *, considered_date - 1 IS DISTINCT FROM
        lag(considered_date) OVER (PARTITION BY hotel_id ORDER BY considered_date) AS starts
    FROM {hotel_days}
    WHERE inventory_rooms > 0 AND no_rooms >= inventory_rooms
)
SELECT hotel_id, min(considered_date) AS first_date, max(considered_date) AS last_date,
    count(*)::INT AS nights, sum(no_rooms - inventory_rooms)::BIGINT AS overbooked_rooms,
    avg(adr) AS mean_adr
FROM (
    SELECT *, sum(starts::INT) OVER (PARTITION BY hotel_id ORDER BY considered_date) AS streak
    FROM sold_out
)
GROUP BY hotel_id, streak

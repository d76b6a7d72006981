SELECT hotel_id, count(*) AS nights,
    if(nights >= 30 AND sum(x * x) >= 0.000001, round(sum(x * y) / sum(x * x), 6), NULL)
        AS elasticity
FROM (
    SELECT hotel_id, ln(adr) - avg(ln(adr)) OVER alike AS x,
        ln(no_rooms) - avg(ln(no_rooms)) OVER alike AS y
    FROM {hotel_days} night
    WHERE considered_date < {today} AND no_rooms > 0 AND adr > 0 AND NOT EXISTS (
        FROM special_events event
        WHERE event.hotel_id = night.hotel_id
            AND start_date <= considered_date AND considered_date <= end_date
    )
    WINDOW alike AS (
        PARTITION BY hotel_id, date_trunc('month', considered_date), isodow(considered_date)
    )
)
GROUP BY hotel_id

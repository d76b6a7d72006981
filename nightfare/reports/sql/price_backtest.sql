SELECT as_of, hotel_id, count(*) AS row_count, count(*) FILTER (dynamic_price > 0) AS priced_rows,
    avg(dynamic_price) FILTER (dynamic_price > 0) AS mean_price,
    count(adr) FILTER (dynamic_price > 0) AS compared_rows,
    avg(abs(dynamic_price - adr)) FILTER (dynamic_price > 0) AS mean_abs_error
FROM (
    FROM {replayed_prices today=2024-01-01}
    UNION ALL FROM {replayed_prices today=2024-02-01}
    UNION ALL FROM {replayed_prices today=2024-03-01}
    UNION ALL FROM {replayed_prices today=2024-04-01}
    UNION ALL FROM {replayed_prices today=2024-05-01}
    UNION ALL FROM {replayed_prices today=2024-06-01}
)
LEFT JOIN (FROM {hotel_days} WHERE considered_date < {today} AND adr > 0)
    USING (hotel_id, considered_date)
GROUP BY ALL

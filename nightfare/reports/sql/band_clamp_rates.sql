SELECT hotel_id, date_trunc('month', considered_date)::DATE AS stay_month,
    count(*) FILTER (NOT priced) AS unpriced,
    count(*) FILTER (priced AND above > 0) AS at_ceiling,
    count(*) FILTER (priced AND above <= 0 AND below > 0) AS at_floor,
    count(*) FILTER (priced AND above <= 0 AND below <= 0) AS inside,
    coalesce(sum(above) FILTER (priced AND above > 0), 0) AS cut_off,
    coalesce(sum(below) FILTER (priced AND above <= 0 AND below > 0), 0) AS lifted,
    1 - inside / nullif(at_ceiling + at_floor + inside, 0) AS clamp_rate
FROM (
    SELECT *, asked_price IS NOT NULL AND max_price > 0 AS priced,
        asked_price - max_price AS above, min_price - asked_price AS below
    FROM {asked_and_bounded_prices}
)
GROUP BY 1, 2

WITH classified AS (
    SELECT hotel_id, night, CASE
        WHEN count(base_date) = 0 THEN 'missing'
        WHEN count(*) > 1 THEN 'conflict'
        WHEN bool_or(base_price + min_price + max_price IS NULL) THEN 'incomplete'
        WHEN bool_or(min_price > max_price) THEN 'inverted'
        WHEN bool_or(base_price < min_price OR base_price > max_price) THEN 'base_outside'
    END AS problem
    FROM {remaining_nights} wanted
    LEFT JOIN (SELECT DISTINCT * FROM {clean_bands}) band
        ON band.room_type_id = wanted.room_type_id AND base_date = night
    GROUP BY 1, 2
)
SELECT hotel_id, min(night) AS first_date, max(night) AS last_date, problem, count(*)::INT AS days
FROM (
    SELECT *, row_number() OVER (PARTITION BY hotel_id ORDER BY night)
        - row_number() OVER (PARTITION BY hotel_id, problem ORDER BY night) AS span
    FROM classified
)
WHERE problem IS NOT NULL
GROUP BY hotel_id, problem, span

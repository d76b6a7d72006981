WITH spans AS (
    SELECT DISTINCT hotel_id, start_date, end_date, power
    FROM {events_that_count}
    WHERE hotel_id IS NOT NULL AND start_date <= end_date
), openings AS (
    SELECT DISTINCT hotel_id, start_date AS opening
    FROM spans span
    WHERE NOT EXISTS (
        FROM spans earlier
        WHERE earlier.hotel_id = span.hotel_id AND earlier.start_date < span.start_date
            AND earlier.end_date + 1 >= span.start_date
    )
)
SELECT spans.hotel_id, opening AS start_date, max(spans.end_date) AS end_date,
    (max(spans.end_date) - opening + 1)::INT AS days, count(*) AS event_count,
    max(power) AS peak_power
FROM spans
ASOF JOIN openings ON openings.hotel_id = spans.hotel_id AND spans.start_date >= opening
GROUP BY 1, 2

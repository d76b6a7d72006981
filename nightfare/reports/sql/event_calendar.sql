WITH days AS (
    SELECT hotel_id, date_day, count(*) AS event_count, max(power) AS holiday_power,
        max(power) FILTER (power IN (SELECT power FROM event_coefficients)) AS hse
    FROM {days_of_events}
    GROUP BY ALL
)
SELECT *,
    coalesce((SELECT max(coefficient) FROM {clean_coefficients} WHERE power = hse), 1)
        AS coefficient
FROM days

WITH days AS (
    SELECT night.hotel_id, month(considered_date) AS month, isodow(considered_date) AS weekday,
        revpar, event_count, holiday_power
    FROM {hotel_days} night
    LEFT JOIN {event_calendar} calendar
        ON calendar.hotel_id = night.hotel_id AND date_day = considered_date
    WHERE year(considered_date) = year({today}) AND considered_date < {today}
        AND revpar IS NOT NULL AND inventory_rooms > 0
), baselines AS (
    SELECT hotel_id, month, weekday, median(revpar) AS baseline
    FROM days
    WHERE event_count IS NULL
    GROUP BY ALL
)
SELECT holiday_power, count(*) AS nights, count(DISTINCT hotel_id) AS hotel_count,
    avg(revpar) AS event_revpar, avg(baseline) AS baseline_revpar,
    event_revpar / nullif(baseline_revpar, 0) AS observed_multiplier,
    (SELECT max(coefficient) FROM {clean_coefficients} WHERE power = holiday_power) AS coefficient
FROM days
JOIN baselines USING (hotel_id, month, weekday)
WHERE holiday_power IS NOT NULL
GROUP BY holiday_power

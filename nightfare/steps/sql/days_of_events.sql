WITH calendar AS (
    SELECT make_date(year({today}), 1, 1) + n::INT AS date_day FROM range(366) days (n)
)
SELECT hotel_id, date_day, power
FROM (SELECT DISTINCT hotel_id, start_date, end_date, power FROM {events_that_count})
JOIN calendar ON start_date <= date_day AND date_day <= end_date
WHERE hotel_id IS NOT NULL AND year(date_day) = year({today})

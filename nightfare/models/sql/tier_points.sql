SELECT hotel_id, considered_date, coalesce(revpar, 0) AS revpar
FROM {daily_performance}
WHERE year(considered_date) = year({today})

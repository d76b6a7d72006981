WITH days AS (
    SELECT *, date_trunc('month', considered_date) AS stay_month
    FROM {hotel_days}
    WHERE revpar IS NOT NULL
)
SELECT hotel_id, considered_date, revpar, median_revpar, mad,
    (revpar - median_revpar) / mad AS score
FROM days
JOIN (
    SELECT hotel_id, stay_month, median(revpar) AS median_revpar, mad(revpar) AS mad
    FROM days
    GROUP BY ALL
    HAVING count(*) >= 10
) USING (hotel_id, stay_month)
WHERE mad > 0 AND abs(revpar - median_revpar) > 6 * mad

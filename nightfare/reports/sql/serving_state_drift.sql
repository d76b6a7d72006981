SELECT hotel_id, considered_date, count(*) FILTER (side = 'state') AS state_rows,
    count(*) FILTER (side = 'run') AS run_rows,
    max(dynamic_price) FILTER (side = 'state') AS state_price,
    max(dynamic_price) FILTER (side = 'run') AS run_price,
    CASE
        WHEN run_rows = 0 THEN 'stale'
        WHEN hotel_id NOT IN (FROM {served_hotels}) THEN 'new_hotel'
        WHEN state_rows = 0 THEN 'dropped'
        WHEN state_price IS NOT DISTINCT FROM run_price THEN 'same'
        ELSE 'changed'
    END AS status
FROM (
    SELECT 'state' AS side, * FROM {clean_state}
    UNION ALL BY NAME
    SELECT 'run' AS side, * FROM {serving_copy}
)
WHERE hotel_id IS NOT NULL AND considered_date >= {today}
GROUP BY 1, 2

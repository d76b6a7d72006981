WITH held AS (
    SELECT 'pricing_state' AS table_name, hotel_id, price_index, false AS keeps_version
    FROM {clean_state}
    UNION ALL
    SELECT 'price_history', hotel_id, price_index, coalesce(version = max(version) OVER (), false)
    FROM {clean_history}
), judged AS (
    SELECT held.*,
        hotel_id IS NOT NULL AND room_type_id IS NULL AS retired,
        retired AND NOT keeps_version AS archived
    FROM held LEFT JOIN hotels ON id = hotel_id
)
SELECT table_name, hotel_id, retired,
    count(*) FILTER (NOT archived) AS kept_rows,
    count(*) FILTER (archived) AS archived_rows,
    sum(price_index) FILTER (NOT archived) AS kept_index,
    sum(price_index) FILTER (archived) AS archived_index
FROM judged
GROUP BY ALL

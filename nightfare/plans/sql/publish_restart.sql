SELECT table_name, hotel_id, count(*) AS row_count, count(price_index) AS indexed_rows,
    sum(price_index) AS index_total, max(version) AS max_version
FROM (
    SELECT 'price_history' AS table_name, hotel_id, price_index, version FROM {history_after_run}
    UNION ALL
    SELECT 'pricing_state', hotel_id, price_index, NULL FROM {update_or_append_state}
)
WHERE hotel_id IS NOT NULL
GROUP BY ALL

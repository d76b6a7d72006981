SELECT DISTINCT * FROM {latest_records}
UNION ALL BY NAME (
    SELECT * FROM {clean_history}
    WHERE version = (SELECT max(version) FROM price_history)
        AND version NOT IN (SELECT version FROM {latest_records} WHERE version IS NOT NULL)
    ORDER BY ALL NULLS LAST
    LIMIT 1
)

SELECT * REPLACE (
    if(version = (SELECT max(version) FROM price_history), NULL, price_index) AS price_index
)
FROM {clean_history}

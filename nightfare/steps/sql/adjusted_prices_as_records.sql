SELECT * FROM price_history WHERE false
UNION ALL BY NAME
SELECT * EXCLUDE (base_price, min_price, max_price, coefficient) FROM {event_price_workings}

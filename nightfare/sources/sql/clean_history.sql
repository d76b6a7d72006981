-- The price history with NaN as null.
SELECT * REPLACE (
    if(isnan(adr), NULL, adr) AS adr,
    if(isnan(current_occupancy), NULL, current_occupancy) AS current_occupancy,
    if(isnan(current_price), NULL, current_price) AS current_price,
    if(isnan(dynamic_price), NULL, dynamic_price) AS dynamic_price,
    if(isnan(previous_week_occupancy), NULL, previous_week_occupancy) AS previous_week_occupancy,
    if(isnan(price_index), NULL, price_index) AS price_index
)
FROM price_history

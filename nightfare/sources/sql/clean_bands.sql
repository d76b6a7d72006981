-- The price bands with NaN as null.
SELECT * REPLACE (
    if(isnan(base_price), NULL, base_price) AS base_price,
    if(isnan(min_price), NULL, min_price) AS min_price,
    if(isnan(max_price), NULL, max_price) AS max_price
)
FROM price_bands

SELECT * EXCLUDE (p),
    round(if(p < min_price, min_price, if(p > max_price, max_price, p))) AS dynamic_price
FROM (
    SELECT *, round(
        (0.4 * base_price + 0.5 * max_price + 0.1 * min_price)
            * price_index * ifnull(coefficient, 1),
        6
    ) AS p
    FROM {records_with_bands}
    LEFT JOIN {multipliers} USING (hotel_id, date_day)
)

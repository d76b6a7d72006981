SELECT * EXCLUDE (row_no),
    round((0.4 * base_price + 0.5 * max_price + 0.1 * min_price) * price_index, 6) AS asked_price,
    round_even(
        CASE
            WHEN asked_price > max_price THEN max_price
            WHEN asked_price < min_price THEN min_price
            ELSE asked_price
        END, 0
    ) AS dynamic_price
FROM {numbered_features}
JOIN (
    SELECT row_no, if(count(factor) = 11, sum(factor * weight ORDER BY term), NULL) AS price_index
    FROM {terms_of_the_year}
    GROUP BY row_no
) USING (row_no)

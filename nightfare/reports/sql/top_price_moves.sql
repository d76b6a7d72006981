SELECT hotel_id,
    row_number() OVER (PARTITION BY hotel_id ORDER BY abs(price_change) DESC, considered_date)::INT
        AS move_rank,
    considered_date, served_price, fresh_price, price_change
FROM (
    SELECT hotel_id, considered_date, max(served.dynamic_price) AS served_price,
        max(fresh.dynamic_price) AS fresh_price, fresh_price - served_price AS price_change
    FROM {dynamic_prices} fresh
    JOIN {clean_state} served USING (hotel_id, considered_date)
    WHERE fresh.dynamic_price > 0 AND served.dynamic_price > 0
    GROUP BY 1, 2
)
WHERE price_change != 0
QUALIFY move_rank <= 10

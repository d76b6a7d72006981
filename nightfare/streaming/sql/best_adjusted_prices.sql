SELECT hotel_id, date_day, hse, price_index, dynamic_price
FROM {holiday_adjusted_prices}
QUALIFY row_number() OVER (
    PARTITION BY hotel_id, date_day
    ORDER BY hse DESC NULLS LAST, dynamic_price DESC NULLS LAST, price_index DESC NULLS LAST
) = 1

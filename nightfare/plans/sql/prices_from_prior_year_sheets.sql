SELECT hotel_id, considered_date, line_no, price_index,
    0.9 + (price_index - 0.9) * if(price_index > 1.13, 0.45, if(price_index < 0.7, 0.35, 1))
        AS damped_index,
    dynamic_price
FROM {dynamic_prices pricing_features=override_prior_year}
SEMI JOIN prior_year USING (hotel_id)

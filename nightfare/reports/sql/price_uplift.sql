SELECT hotel_id, considered_date, base_price, dynamic_price,
    dynamic_price / nullif(base_price, 0) - 1 AS base_vs_dynamic
FROM {dynamic_prices}

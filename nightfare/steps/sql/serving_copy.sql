SELECT fresh.* EXCLUDE (price_index, dynamic_price), best.price_index, best.dynamic_price
FROM {dynamic_prices} fresh
LEFT JOIN {best_adjusted_prices} best
    ON best.hotel_id = fresh.hotel_id AND date_day = considered_date

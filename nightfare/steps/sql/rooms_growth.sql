SELECT hotel_id, considered_date, no_rooms, daily_cagr FROM {pricing_features}

SELECT hotel_id, considered_date, cf_occ, cf_occ_previous_week FROM {pricing_features}

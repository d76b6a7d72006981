SELECT hotel_id, considered_date, no_rooms_previous_year, cf_occ_previous_year, adr_previous_year
FROM {pricing_features}

SELECT DISTINCT hotel_id FROM {dynamic_prices} SEMI JOIN {clean_state} USING (hotel_id)

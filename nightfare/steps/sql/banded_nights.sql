SELECT * FROM {latest_figures} LEFT JOIN {distinct_master_bands} USING (hotel_id, considered_date)

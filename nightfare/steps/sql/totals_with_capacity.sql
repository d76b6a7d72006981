SELECT * FROM {totals_per_night} LEFT JOIN {hotel_capacities} USING (hotel_id)

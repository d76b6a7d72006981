SELECT * FROM {serving_copy} ANTI JOIN {served_hotels} USING (hotel_id)

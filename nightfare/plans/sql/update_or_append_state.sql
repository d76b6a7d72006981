SELECT * FROM {clean_state} ANTI JOIN {serving_copy} USING (hotel_id, considered_date)
UNION ALL BY NAME
SELECT * FROM {rows_to_update}
UNION ALL BY NAME
SELECT * FROM {rows_to_append}

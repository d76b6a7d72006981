SELECT *, 'kept' AS action
FROM {clean_state} ANTI JOIN {serving_copy} USING (hotel_id, considered_date)
UNION ALL BY NAME
SELECT *, 'updated' AS action
FROM {last_row_per_night} SEMI JOIN {clean_state} USING (hotel_id, considered_date)
UNION ALL BY NAME
SELECT *, 'inserted' AS action
FROM {last_row_per_night} ANTI JOIN {clean_state} USING (hotel_id, considered_date)

SELECT * FROM {clean_history} UNION ALL BY NAME SELECT * FROM {records_to_append}

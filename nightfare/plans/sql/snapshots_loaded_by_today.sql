SELECT * FROM {clean_snapshots} WHERE loaded_date IS NULL OR loaded_date <= {today}

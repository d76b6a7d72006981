SELECT * FROM {clean_snapshots} WHERE created_date::DATE <= {today}

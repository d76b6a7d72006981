SELECT * FROM special_events WHERE is_imported

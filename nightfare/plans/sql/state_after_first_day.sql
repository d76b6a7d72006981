SELECT * FROM {update_or_append_state today=2024-07-01 clean_history=clean_history}

SELECT * FROM {history_after_run today=2024-07-01}

SELECT max(version) AS max_version FROM {clean_history}

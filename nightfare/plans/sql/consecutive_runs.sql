SELECT hotel_id, considered_date, days_prior, cf_occ_previous_week, price_index, dynamic_price, (
    SELECT max(version)
    FROM {history_after_run today=2024-07-02 clean_history=history_after_first_day}
) AS last_version
FROM {update_or_append_state
    today=2024-07-02 clean_state=state_after_first_day clean_history=history_after_first_day}
WHERE hotel_id IS NOT NULL AND considered_date >= {today}

SELECT *
FROM {clean_history}
SEMI JOIN (
    SELECT * FROM {valid_records}
    QUALIFY rank() OVER (
        PARTITION BY hotel_id, room_type_id, date_day ORDER BY created_date DESC
    ) = 1
) USING (hotel_id, room_type_id, date_day, created_date)

SELECT *
FROM {clean_history}
WHERE COLUMNS(['hotel_id', 'room_type_id', 'date_day', 'created_date', 'version', 'price_index'])
    IS NOT NULL

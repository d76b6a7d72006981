SELECT hotel_id, room_type_id, date_day, version, price_index,
    0.9 + (price_index - 0.9) * if(price_index > 1.13, 0.45, if(price_index < 0.7, 0.35, 1))
        AS damped_index
FROM {clean_history}

SELECT DISTINCT hotel_id, room_type_id AS room_type, date_day, previous_week_occupancy,
    current_occupancy, hse, adr, price_index, dynamic_price
FROM {event_price_workings}

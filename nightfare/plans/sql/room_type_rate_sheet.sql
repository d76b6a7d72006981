SELECT room_type_id, date_day, hotel_id, price_index,
    ifnull(calendar.coefficient, 1) AS coefficient,
    round(least(max_price, greatest(
        min_price, round(anchor_price * price_index * ifnull(calendar.coefficient, 1), 6)
    ))) AS dynamic_price
FROM (
    SELECT hotel_id, considered_date AS date_day, max(price_index) AS price_index
    FROM {dynamic_prices}
    WHERE price_index IS NOT NULL
    GROUP BY ALL
)
JOIN (SELECT id AS room_type_id, * FROM room_types WHERE coalesce(category, '') != 'no_show')
    USING (hotel_id)
JOIN {sound_bands} USING (room_type_id, date_day)
LEFT JOIN {event_calendar} calendar USING (hotel_id, date_day)

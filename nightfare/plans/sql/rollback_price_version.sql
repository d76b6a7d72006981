SELECT served.hotel_id, considered_date,
    if(affected, best.price_index, served.price_index) AS price_index,
    if(affected, best.dynamic_price, served.dynamic_price) AS dynamic_price,
    affected
FROM (
    SELECT *, EXISTS (
        FROM price_history record
        JOIN hotels ON id = record.hotel_id AND hotels.room_type_id = record.room_type_id
        WHERE version = (SELECT max(version) FROM price_history)
            AND id = state.hotel_id AND date_day = considered_date
            AND date_day >= {today} AND year(date_day) = year({today})
    ) AS affected
    FROM {clean_state} state
) served
LEFT JOIN {best_adjusted_prices clean_history=history_after_rollback} best
    ON best.hotel_id = served.hotel_id AND date_day = considered_date

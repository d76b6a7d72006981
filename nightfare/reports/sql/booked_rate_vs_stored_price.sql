WITH indexed AS (
    SELECT night.*, price_index
    FROM {booking_nights} night
    JOIN bookings ON bookings.id = booking_id
    JOIN hotels ON hotels.id = night.hotel_id
    JOIN {valid_records} record ON record.hotel_id = hotels.id
        AND record.room_type_id = hotels.room_type_id AND date_day = stay_date
        AND record.created_date <= bookings.created_date
    WHERE night.room_count > 0 AND revenue IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY booking_id, stay_date ORDER BY record.created_date DESC, price_index DESC
    ) = 1
)
SELECT booking_id, stay_date, hotel_id, revenue / room_count AS paid_rate, price_index,
    round(least(max_price, greatest(min_price, round(anchor_price * price_index, 6))))
        AS recommended_price,
    paid_rate / nullif(recommended_price, 0) AS paid_ratio
FROM indexed
JOIN {sound_bands} band ON band.room_type_id = indexed.room_type_id AND date_day = stay_date

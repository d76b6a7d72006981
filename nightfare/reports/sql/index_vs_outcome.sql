SELECT hotel_id, count(*) AS nights, avg(price_index) AS mean_index,
    avg(occupancy) AS mean_occupancy,
    CASE WHEN count(*) >= 3 AND count(DISTINCT price_index) > 1 AND count(DISTINCT occupancy) > 1
        THEN corr(price_index, occupancy)
    END AS correlation
FROM (
    SELECT night.hotel_id, occupancy, price_index
    FROM {hotel_days} night
    JOIN hotels ON id = night.hotel_id
    JOIN {valid_records} record ON record.hotel_id = id
        AND record.room_type_id = hotels.room_type_id AND date_day = considered_date
    WHERE considered_date < {today} AND occupancy IS NOT NULL
        AND record.created_date::DATE <= date_day
    QUALIFY row_number() OVER (
        PARTITION BY id, date_day ORDER BY record.created_date DESC, price_index DESC
    ) = 1
)
GROUP BY hotel_id

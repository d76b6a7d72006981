WITH booked AS (
    SELECT hotel_id, stay_date, rooms_sold, revenue FROM {room_night_kpis}
), reported AS (
    SELECT hotel_id, considered_date AS stay_date, no_rooms, net_room_revenue
    FROM {hotel_days}
    WHERE no_rooms IS NOT NULL AND net_room_revenue IS NOT NULL
), days AS (
    SELECT *, rooms_sold + no_rooms IS NOT NULL AS paired
    FROM booked FULL JOIN reported USING (hotel_id, stay_date)
)
SELECT hotel_id, date_trunc('month', stay_date)::DATE AS stay_month,
    count(*) FILTER (paired) AS matched_days,
    count(*) FILTER (no_rooms IS NULL) AS booking_only_days,
    count(*) FILTER (rooms_sold IS NULL) AS snapshot_only_days,
    coalesce(sum(rooms_sold) FILTER (paired), 0)::BIGINT AS booked_rooms,
    coalesce(sum(no_rooms) FILTER (paired), 0)::BIGINT AS reported_rooms,
    coalesce(sum(abs(rooms_sold - no_rooms)), 0)::BIGINT AS room_gap,
    coalesce(sum(revenue) FILTER (paired), 0) AS booked_revenue,
    coalesce(sum(net_room_revenue) FILTER (paired), 0) AS reported_revenue
FROM days
WHERE hotel_id IN (SELECT hotel_id FROM booked INTERSECT SELECT hotel_id FROM reported)
GROUP BY ALL

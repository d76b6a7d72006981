WITH nights AS (
    SELECT * FROM {booking_nights} WHERE room_count > 0
), calendar AS (
    SELECT hotel_id,
        min(stay_date) + unnest(range(max(stay_date) - min(stay_date) + 1))::INT AS stay_date
    FROM nights
    GROUP BY hotel_id
), totals AS (
    SELECT hotel_id, stay_date, count(booking_id) AS booking_count,
        coalesce(sum(room_count), 0)::BIGINT AS rooms_sold, coalesce(sum(revenue), 0) AS revenue
    FROM calendar
    LEFT JOIN nights USING (hotel_id, stay_date)
    GROUP BY 1, 2
)
SELECT *, rooms_sold / nullif(capacity, 0) AS occupancy, revenue / nullif(rooms_sold, 0) AS adr,
    revenue / nullif(capacity, 0) AS revpar
FROM totals
LEFT JOIN {hotel_capacities} USING (hotel_id)

WITH moves AS (
    SELECT hotel_id, room_type_id, date_day, created_date, max(price_index) AS point,
        point - lag(point) OVER (
            PARTITION BY hotel_id, room_type_id, date_day ORDER BY created_date
        ) AS move
    FROM {valid_records}
    GROUP BY 1, 2, 3, 4
)
SELECT hotel_id, room_type_id, date_day, count(*) AS points,
    arg_min(point, created_date) AS first_index, arg_max(point, created_date) AS last_index,
    coalesce(max(abs(move)), 0) AS largest_move, coalesce(sum(abs(move)), 0) AS total_move,
    count(*) FILTER (sign(move) * sign(last_move) < 0) AS reversals
FROM (
    SELECT *, lag(nullif(move, 0) IGNORE NULLS) OVER (
        PARTITION BY hotel_id, room_type_id, date_day ORDER BY created_date
    ) AS last_move
    FROM moves
)
GROUP BY ALL

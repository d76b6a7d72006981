WITH kept AS (
    SELECT * FROM {whole_hotel_snapshots}
    WHERE no_rooms IS NOT NULL AND net_room_revenue IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY company_id, considered_date, created_date
        ORDER BY no_rooms DESC, net_room_revenue DESC
    ) = 1
), steps AS (
    SELECT *, no_rooms - lag(no_rooms) OVER night AS rooms,
        net_room_revenue - lag(net_room_revenue) OVER night AS revenue
    FROM kept
    WINDOW night AS (PARTITION BY company_id, considered_date ORDER BY created_date)
)
SELECT company_id, created_date::DATE AS report_date,
    date_trunc('month', considered_date)::DATE AS stay_month, count(*) AS step_count,
    sum(if(rooms > 0, rooms, 0))::BIGINT AS rooms_gained,
    sum(if(rooms < 0, -rooms, 0))::BIGINT AS rooms_lost,
    sum(if(revenue > 0, revenue, 0)) AS revenue_gained,
    sum(if(revenue < 0, -revenue, 0)) AS revenue_lost
FROM steps
WHERE rooms IS NOT NULL
GROUP BY ALL

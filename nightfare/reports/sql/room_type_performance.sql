WITH winners AS (
    SELECT *
    FROM {clean_snapshots}
    JOIN room_types ON id = hotel_booking_room_type_id
    WHERE hotel_id IS NOT NULL AND considered_date IS NOT NULL AND created_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, considered_date
        ORDER BY created_date DESC, cf_occ DESC NULLS LAST, net_room_revenue DESC NULLS LAST,
            no_rooms DESC NULLS LAST, inventory_rooms DESC NULLS LAST
    ) = 1
), months AS (
    SELECT id AS room_type_id, date_trunc('month', considered_date)::DATE AS stay_month, hotel_id,
        category, count(*) AS days, sum(no_rooms)::BIGINT AS rooms_sold,
        sum(net_room_revenue) AS revenue, rooms_sold / sum(inventory_rooms) AS occupancy,
        revenue / nullif(rooms_sold, 0) AS adr
    FROM winners
    WHERE net_room_revenue IS NOT NULL AND no_rooms IS NOT NULL AND inventory_rooms > 0
    GROUP BY 1, 2, 3, 4
)
SELECT *,
    revenue / nullif(sum(revenue) OVER (PARTITION BY hotel_id, stay_month), 0) AS revenue_share
FROM months

SELECT scope || '_' || period AS level, hotel_id,
    date_trunc(period, considered_date)::DATE AS period_start, count(*) AS days,
    sum(no_rooms)::BIGINT AS rooms_sold, sum(inventory_rooms)::BIGINT AS rooms_available,
    sum(net_room_revenue) AS revenue, rooms_sold / rooms_available AS occupancy,
    revenue / nullif(rooms_sold, 0) AS adr, revenue / rooms_available AS revpar
FROM (
    SELECT 'hotel' AS scope, * FROM {measurable_days}
    UNION ALL BY NAME
    SELECT DISTINCT 'portfolio' AS scope, * EXCLUDE (hotel_id) FROM {measurable_days}
), (VALUES ('month'), ('year')) periods (period)
GROUP BY 1, 2, 3

WITH last_year AS (
    SELECT hotel_id, week_number, day_of_week, no_rooms AS no_rooms_previous_year,
        cf_occ AS cf_occ_previous_year, cf_adr_by_room AS adr_previous_year
    FROM {week_slots}
    WHERE year = year({today}) - 1
)
SELECT hotel_id, considered_date, net_room_revenue, no_rooms, inventory_rooms, cf_occ,
    cf_adr_by_room, revpar, abs(days_prior) AS days_prior, base_price, min_price, max_price,
    holiday_power, month, year, day, day_of_week, week_number,
    no_rooms_previous_year, cf_occ_previous_year, adr_previous_year, cf_occ_previous_week,
    coalesce(no_rooms / nullif(lag(no_rooms) OVER in_order, 0) - 1, 0) AS daily_cagr,
    new_cluster
FROM {days_of_the_year}
LEFT JOIN last_year USING (hotel_id, week_number, day_of_week)
LEFT JOIN {pace_feature} USING (hotel_id, considered_date)
JOIN {tiers_of_values} USING (hotel_id, revpar)
WINDOW in_order AS (
    PARTITION BY hotel_id
    ORDER BY considered_date, net_room_revenue, no_rooms, inventory_rooms, cf_occ, cf_adr_by_room,
        revpar, base_price, min_price, max_price
)

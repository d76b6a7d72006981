SELECT hotel_id, year, week_number, day_of_week, considered_date, net_room_revenue, no_rooms,
    inventory_rooms, cf_occ, cf_adr_by_room
FROM {calendar_days}
QUALIFY row_number() OVER (
    PARTITION BY hotel_id, year, week_number, day_of_week
    ORDER BY considered_date, net_room_revenue, no_rooms, inventory_rooms, cf_occ, cf_adr_by_room
) = 1

SELECT hotel_id, considered_date, net_room_revenue, inventory_rooms, revpar FROM {stay_night_kpis}

SELECT hotel_id, considered_date, net_room_revenue, no_rooms, inventory_rooms,
    cf_occ / 100 AS cf_occ, cf_adr_by_room,
    round(round(
        net_room_revenue / if(inventory_rooms = 0 OR net_room_revenue = 0, 1, inventory_rooms), 6
    )) AS revpar
FROM {newest_snapshots_by_hotel}

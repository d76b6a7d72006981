SELECT hotel_id, considered_date, no_rooms / nullif(capacity, 0) AS cf_occ, no_rooms,
    cf_adr_by_room, net_room_revenue,
    round(round(net_room_revenue / nullif(capacity, 0), 6)) AS revpar, capacity AS inventory_rooms
FROM {totals_with_capacity}

SELECT id AS hotel_id, considered_date, company_id, created_date, net_room_revenue, no_rooms,
    inventory_rooms, cf_occ / 100 AS occupancy, cf_adr_by_room AS adr,
    round(round(
        net_room_revenue / if(inventory_rooms = 0 OR net_room_revenue = 0, 1, inventory_rooms), 6
    )) AS revpar
FROM {merge_snapshot_loads}
JOIN hotels USING (company_id)
WHERE hotel_booking_room_type_id IS NULL

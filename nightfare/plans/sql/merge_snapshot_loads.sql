SELECT company_id, considered_date, hotel_booking_room_type_id, created_date, net_room_revenue,
    no_rooms, inventory_rooms, cf_occ, cf_adr_by_room
FROM {clean_snapshots}
WHERE company_id IS NOT NULL AND considered_date IS NOT NULL AND created_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY company_id, considered_date, hotel_booking_room_type_id
    ORDER BY created_date DESC, cf_occ DESC NULLS LAST, net_room_revenue DESC NULLS LAST,
        no_rooms DESC NULLS LAST, inventory_rooms DESC NULLS LAST, cf_adr_by_room DESC NULLS LAST
) = 1

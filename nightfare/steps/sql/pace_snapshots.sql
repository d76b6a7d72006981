SELECT company_id, considered_date, created_date, net_room_revenue, no_rooms, inventory_rooms,
    cf_occ, cf_adr_by_room, as_of
FROM {whole_hotel_snapshots}
JOIN (VALUES ({today}), ({today} - 8)) cutoffs (as_of) ON created_date::DATE <= as_of
WHERE considered_date >= {today}
QUALIFY rank() OVER (PARTITION BY company_id, considered_date, as_of ORDER BY created_date DESC) = 1

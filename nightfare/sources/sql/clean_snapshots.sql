-- The snapshots with NaN as null.
SELECT * REPLACE (
    if(isnan(net_room_revenue), NULL, net_room_revenue) AS net_room_revenue,
    if(isnan(cf_occ), NULL, cf_occ) AS cf_occ,
    if(isnan(cf_adr_by_room), NULL, cf_adr_by_room) AS cf_adr_by_room
)
FROM snapshots

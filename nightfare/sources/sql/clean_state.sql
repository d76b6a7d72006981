-- The serving table with NaN as null, and the hotel first.
SELECT hotel_id, * EXCLUDE (hotel_id) REPLACE (
    if(isnan(net_room_revenue), NULL, net_room_revenue) AS net_room_revenue,
    if(isnan(cf_occ), NULL, cf_occ) AS cf_occ,
    if(isnan(cf_adr_by_room), NULL, cf_adr_by_room) AS cf_adr_by_room,
    if(isnan(revpar), NULL, revpar) AS revpar,
    if(isnan(base_price), NULL, base_price) AS base_price,
    if(isnan(min_price), NULL, min_price) AS min_price,
    if(isnan(max_price), NULL, max_price) AS max_price,
    if(isnan(cf_occ_previous_year), NULL, cf_occ_previous_year) AS cf_occ_previous_year,
    if(isnan(adr_previous_year), NULL, adr_previous_year) AS adr_previous_year,
    if(isnan(cf_occ_previous_week), NULL, cf_occ_previous_week) AS cf_occ_previous_week,
    if(isnan(daily_cagr), NULL, daily_cagr) AS daily_cagr,
    if(isnan(price_index), NULL, price_index) AS price_index,
    if(isnan(dynamic_price), NULL, dynamic_price) AS dynamic_price
)
FROM pricing_state

SELECT night.hotel_id, considered_date, net_room_revenue, no_rooms, inventory_rooms, cf_occ,
    cf_adr_by_room, revpar, (considered_date - {today})::INT AS days_prior,
    base_price, min_price, max_price, holiday_power
FROM {banded_nights} night
LEFT JOIN {holiday_peaks} peak ON peak.hotel_id = night.hotel_id AND date_day = considered_date

SELECT *
FROM {serving_copy}
QUALIFY row_number() OVER (
    PARTITION BY hotel_id, considered_date
    ORDER BY net_room_revenue DESC, no_rooms DESC, inventory_rooms DESC, cf_occ DESC,
        cf_adr_by_room DESC, revpar DESC, base_price DESC, min_price DESC, max_price DESC,
        abs(daily_cagr)
) = 1

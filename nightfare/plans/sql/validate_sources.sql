WITH checks AS (
    SELECT ['snapshot_company', 'snapshot_time', 'snapshot_occupancy'] AS rules, count(*) AS size, [
        count(*) FILTER ((company_id IN (SELECT company_id FROM hotels)) IS NOT TRUE),
        count(*) FILTER (considered_date IS NULL OR created_date IS NULL),
        count(*) FILTER (cf_occ NOT BETWEEN 0 AND 100)
    ] AS bad FROM {clean_snapshots}
    UNION ALL
    SELECT ['hotel_room_type'], count(*), [count(room_type_id) - count(room_types.id)]
    FROM hotels LEFT JOIN room_types ON room_types.id = room_type_id AND hotel_id = hotels.id
    UNION ALL
    SELECT ['room_type_hotel'], count(*), [
        count(*) FILTER ((hotel_id IN (SELECT id FROM hotels)) IS NOT TRUE)
    ] FROM room_types
    UNION ALL
    SELECT ['band_room_type', 'band_order'], count(*), [
        count(*) FILTER ((room_type_id IN (SELECT id FROM room_types)) IS NOT TRUE),
        count(*) FILTER (min_price > max_price)
    ] FROM {clean_bands}
    UNION ALL
    SELECT ['event_order', 'event_power'], count(*), [
        count(*) FILTER (start_date > end_date),
        count(*) FILTER ((power IN (SELECT power FROM event_coefficients)) IS NOT TRUE)
    ] FROM special_events
    UNION ALL
    SELECT ['booking_hotel', 'booking_order', 'booking_unpriced'], count(*), [
        count(*) FILTER ((hotel_id IN (SELECT id FROM hotels)) IS NOT TRUE),
        count(*) FILTER (arrival_date > departure_date),
        count(*) FILTER ((id IN (SELECT hotel_booking_id FROM booking_prices)) IS NOT TRUE)
    ] FROM bookings
    UNION ALL
    SELECT ['charge_booking'], count(*), [
        count(*) FILTER ((hotel_booking_id IN (SELECT id FROM bookings)) IS NOT TRUE)
    ] FROM booking_prices
    UNION ALL
    SELECT ['history_invalid'], count(*), [count(*) FILTER (version IS NULL OR price_index IS NULL)]
    FROM {clean_history}
    UNION ALL
    SELECT ['state_repeat'], count(*), [
        count(*) FILTER (hotel_id IS NOT NULL AND considered_date IS NOT NULL AND sharing > 1)
    ] FROM (
        SELECT *, count(*) OVER (PARTITION BY hotel_id, considered_date) AS sharing
        FROM pricing_state
    )
)
SELECT unnest(rules) AS rule, size AS table_rows, unnest(bad) AS bad_rows FROM checks

SELECT hotel_id, if(hotel_id IN (FROM {served_hotels}), 'update', 'append') AS action,
    state_rows, served_prices, served_total, version, history_rows, index_total
FROM (
    SELECT hotel_id, version, count(*) AS history_rows, sum(price_index) AS index_total
    FROM {records_to_append}
    GROUP BY ALL
)
JOIN (
    SELECT hotel_id, count(*) AS state_rows, count(dynamic_price) AS served_prices,
        sum(dynamic_price) AS served_total
    FROM {update_or_append_state}
    GROUP BY ALL
) USING (hotel_id)

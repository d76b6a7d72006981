SELECT hotel_id, considered_date, old_price, new_price,
    old_price IS DISTINCT FROM new_price AS moved
FROM (
    SELECT hotel_id, considered_date, max(dynamic_price) AS new_price
    FROM {dynamic_prices}
    GROUP BY ALL
)
LEFT JOIN (
    SELECT hotel_id, considered_date, max(dynamic_price) AS old_price
    FROM {dynamic_prices clean_snapshots=snapshots_loaded_by_today}
    GROUP BY ALL
) USING (hotel_id, considered_date)
WHERE hotel_id IN (
    SELECT id FROM hotels JOIN {two_year_snapshots} USING (company_id) WHERE loaded_date > {today}
)

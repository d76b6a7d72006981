SELECT hotel_id, row_no, considered_date, date_day AS source_date, price_index, dynamic_price,
    coalesce(date_day = considered_date, false) AS aligned
FROM (
    SELECT hotel_id, considered_date,
        row_number() OVER (PARTITION BY hotel_id ORDER BY considered_date)::INT AS row_no
    FROM {dynamic_prices}
)
LEFT JOIN (
    SELECT *, row_number() OVER (
        PARTITION BY hotel_id
        ORDER BY date_day, hse NULLS FIRST, dynamic_price NULLS FIRST, price_index NULLS FIRST
    )::INT AS row_no
    FROM {holiday_adjusted_prices}
) USING (hotel_id, row_no)

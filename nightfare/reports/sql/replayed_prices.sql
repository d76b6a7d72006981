SELECT {today} AS as_of, hotel_id, considered_date, dynamic_price
FROM {dynamic_prices clean_snapshots=snapshots_created_by_today}

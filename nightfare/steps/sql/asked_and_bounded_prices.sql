SELECT hotel_id, considered_date, base_price, min_price, max_price, asked_price, dynamic_price
FROM {prices_of_the_year}
WHERE considered_date >= {today}

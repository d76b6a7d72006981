SELECT hotel_id, considered_date, price_index FROM {prices_of_the_year}

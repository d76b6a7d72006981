SELECT * EXCLUDE (asked_price) FROM {prices_of_the_year} WHERE considered_date >= {today}

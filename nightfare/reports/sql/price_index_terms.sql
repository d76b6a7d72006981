SELECT hotel_id, considered_date, term, raw_value, range_min, range_max, factor,
    factor * weight AS contribution
FROM {terms_of_the_year}
WHERE considered_date >= {today}

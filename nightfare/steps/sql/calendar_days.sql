SELECT *, month(considered_date)::INT AS month, year(considered_date)::INT AS year,
    day(considered_date)::INT AS day, (isodow(considered_date) - 1)::INT AS day_of_week,
    week(considered_date)::INT AS week_number
FROM {filled_days}

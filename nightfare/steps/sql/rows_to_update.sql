SELECT incoming.* REPLACE (
    served.month AS month, served.year AS year, served.day AS day,
    served.day_of_week AS day_of_week, served.week_number AS week_number
)
FROM {clean_state} served
JOIN {last_row_per_night} incoming USING (hotel_id, considered_date)

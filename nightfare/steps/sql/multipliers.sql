SELECT DISTINCT hotel_id, date_day, power AS hse, coefficient
FROM {days_of_events}
JOIN {clean_coefficients} USING (power)
WHERE date_day >= {today}

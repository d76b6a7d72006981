SELECT hotel_id, max(date_day) AS date_day, max(power) AS holiday_power
FROM {days_of_events}
GROUP BY hotel_id

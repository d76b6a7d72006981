SELECT *, (
    SELECT max(power) FROM {days_of_events} days
    WHERE days.hotel_id = night.hotel_id AND date_day = considered_date
) AS holiday_power
FROM {latest_figures} night

SELECT DISTINCT hotels.id AS hotel_id, base_date AS date_day, occupancy_rates, occupancy_rates_past
FROM hotels
JOIN price_bands USING (room_type_id)
LEFT JOIN {company_pace} pace ON pace.company_id = hotels.company_id AND considered_date = base_date
WHERE base_date >= {today}

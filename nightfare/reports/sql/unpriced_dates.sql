SELECT hotel_id, night AS considered_date,
    NOT EXISTS (
        FROM {daily_performance} found
        WHERE found.hotel_id = wanted.hotel_id AND found.considered_date = night
    ) AS no_snapshot,
    NOT EXISTS (
        FROM {distinct_master_bands} found
        WHERE found.hotel_id = wanted.hotel_id AND found.considered_date = night AND max_price > 0
    ) AS no_band,
    NOT EXISTS (
        FROM {daily_performance} found
        WHERE found.hotel_id = wanted.hotel_id AND year(found.considered_date) = year(night) - 1
            AND week(found.considered_date) = week(night)
            AND isodow(found.considered_date) = isodow(night)
    ) AS no_prior_year,
    NOT EXISTS (
        FROM {occupancy_pace} found
        WHERE found.hotel_id = wanted.hotel_id AND date_day = night
            AND occupancy_rates_past IS NOT NULL
    ) AS no_pace
FROM {remaining_nights} wanted
WHERE NOT EXISTS (
    FROM {dynamic_prices} found
    WHERE found.hotel_id = wanted.hotel_id AND found.considered_date = night AND dynamic_price > 0
)

SELECT hotel_id, date_day AS considered_date, occupancy_rates_past AS cf_occ_previous_week
FROM {occupancy_pace}

SELECT hotel_id, considered_date, no_rooms, revpar, new_cluster, price_index, dynamic_price
FROM {dynamic_prices latest_figures=two_year_booked_figures}

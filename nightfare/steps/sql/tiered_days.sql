SELECT hotel_id, considered_date, revpar, new_cluster
FROM {tier_points}
JOIN {tiers_of_values} USING (hotel_id, revpar)

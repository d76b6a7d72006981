SELECT hotel_id, new_cluster, min_revpar FROM {demand_tiers}

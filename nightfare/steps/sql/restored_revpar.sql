SELECT hotel_id, considered_date,
    coalesce((revpar - low) / nullif(high - low, 0), 0) AS scaled_revpar, revpar
FROM {tier_points}
JOIN (SELECT hotel_id, min(revpar) AS low, max(revpar) AS high FROM {tier_points} GROUP BY ALL)
    USING (hotel_id)

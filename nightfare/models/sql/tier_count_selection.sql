SELECT hotel_id, k, max(new_cluster) AS tiers, min(size) AS smallest_tier,
    sum((revpar - tier_mean) ** 2) AS inertia,
    inertia / nullif(sum((revpar - hotel_mean) ** 2), 0) AS unexplained
FROM (
    SELECT *, count(*) OVER tier AS size, avg(revpar) OVER tier AS tier_mean,
        avg(revpar) OVER (PARTITION BY hotel_id, k) AS hotel_mean
    FROM {tier_points}
    JOIN {tiers_of_values pricing_tier_count=candidate_tier_counts} USING (hotel_id, revpar)
    WINDOW tier AS (PARTITION BY hotel_id, k, new_cluster)
)
GROUP BY hotel_id, k

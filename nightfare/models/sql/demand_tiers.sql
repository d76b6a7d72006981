SELECT hotel_id, new_cluster, count(*) AS points, min(revpar) AS min_revpar,
    max(revpar) AS max_revpar, avg(revpar) AS mean_revpar
FROM {tiered_days}
GROUP BY ALL

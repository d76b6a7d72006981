SELECT hotel_id, considered_date, size_class, revpar, count(*) OVER others AS peers,
    avg(revpar) OVER others AS peer_revpar, 100 * revpar / nullif(peer_revpar, 0) AS revpar_index,
    rank() OVER (PARTITION BY considered_date, size_class ORDER BY revpar DESC)::INT AS revpar_rank
FROM (
    SELECT *, if(inventory_rooms < 30, 'small', if(inventory_rooms < 100, 'medium', 'large'))
        AS size_class
    FROM {hotel_days}
    WHERE revpar IS NOT NULL AND inventory_rooms > 0
)
WINDOW others AS (
    PARTITION BY considered_date, size_class
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)

-- The tier of each distinct revpar: thirty steps of k-means from evenly spread values.
WITH RECURSIVE points AS (
    SELECT hotel_id, revpar, count(*) AS weight,
        row_number() OVER (PARTITION BY hotel_id ORDER BY revpar) - 1 AS place,
        count(*) OVER (PARTITION BY hotel_id) AS m
    FROM {tier_points}
    GROUP BY hotel_id, revpar
), centres AS (
    SELECT 0 AS step, hotel_id, k, j, revpar AS centre
    FROM points, {pricing_tier_count}, range(least(k, m)) numbers (j)
    WHERE place = (2 * j + 1) * m // (2 * least(k, m))
    UNION ALL
    SELECT step + 1, hotel_id, k, j, coalesce(
        sum(revpar * weight) FILTER (j = nearest) / sum(weight) FILTER (j = nearest), centre
    )
    FROM (
        SELECT *, min(j) FILTER (is_near) OVER (PARTITION BY hotel_id, k, revpar) AS nearest
        FROM (
            SELECT *, abs(revpar - centre) - 1e-9
                <= min(abs(revpar - centre)) OVER (PARTITION BY hotel_id, k, revpar) AS is_near
            FROM centres JOIN points USING (hotel_id)
            WHERE step < 30
        )
    )
    GROUP BY step, hotel_id, k, j, centre
), assigned AS (
    SELECT hotel_id, k, revpar, min(j) AS j
    FROM (
        SELECT * FROM centres JOIN points USING (hotel_id)
        WHERE step = 30
        QUALIFY abs(revpar - centre) - 1e-9
            <= min(abs(revpar - centre)) OVER (PARTITION BY hotel_id, k, revpar)
    )
    GROUP BY ALL
)
SELECT hotel_id, k, revpar,
    dense_rank() OVER (PARTITION BY hotel_id, k ORDER BY lowest)::INT AS new_cluster
FROM (SELECT *, min(revpar) OVER (PARTITION BY hotel_id, k, j) AS lowest FROM assigned)

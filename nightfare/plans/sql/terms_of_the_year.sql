-- Eleven rows per feature row: each term of the index with its range, factor and weight.
WITH terms AS (
    SELECT row_no, hotel_id, considered_date, term, raw_value, weight::DOUBLE AS weight,
        min(raw_value) OVER (PARTITION BY hotel_id, term) AS range_min,
        max(raw_value) OVER (PARTITION BY hotel_id, term) AS range_max
    FROM (
        SELECT row_no, hotel_id, considered_date, cf_adr_by_room, adr_previous_year, cf_occ, revpar,
            new_cluster, cf_occ_previous_year, cf_occ_previous_week, no_rooms,
            no_rooms_previous_year, days_prior, daily_cagr
        FROM {numbered_features}
    ) UNPIVOT INCLUDE NULLS (
        raw_value FOR term IN (COLUMNS(* EXCLUDE (row_no, hotel_id, considered_date)))
    )
    JOIN (
        VALUES ('cf_adr_by_room', 0.2), ('adr_previous_year', 0.2), ('cf_occ', 0.3),
            ('revpar', 0.15), ('new_cluster', 0.2), ('cf_occ_previous_year', 0.2),
            ('cf_occ_previous_week', 0.05), ('no_rooms', 0.05), ('no_rooms_previous_year', 0.02),
            ('days_prior', 0.1), ('daily_cagr', 0.03)
    ) weights (term, weight) USING (term)
)
SELECT *,
    (raw_value - range_min) / if(range_max = range_min, 1, range_max - range_min) AS scaled,
    CASE
        WHEN term IN ('new_cluster', 'daily_cagr') THEN raw_value
        WHEN term = 'days_prior' THEN 1 / (scaled + 1)
        ELSE scaled
    END AS factor
FROM terms

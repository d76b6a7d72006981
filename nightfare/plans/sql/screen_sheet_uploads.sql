WITH screened AS (
    SELECT hotel_id, line_no, cell_count, raw_line,
        CASE
            WHEN cell_count > 4 THEN 'too_many_cells'
            WHEN cell_count < 4 THEN 'too_few_cells'
        END AS misfit
    FROM {uploaded_lines}
)
SELECT s.hotel_id, s.line_no, cell_count, coalesce(misfit, l.outcome) AS outcome,
    if(l.outcome = 'accepted', NULL, raw_line) AS raw_line,
    considered_date, cf_occ_previous_year, no_rooms_previous_year, adr_previous_year
FROM screened s
LEFT JOIN (SELECT DISTINCT * FROM {load_prior_year sheet_lines=uploaded_lines}) l
    ON l.hotel_id = s.hotel_id AND l.line_no = s.line_no AND misfit IS NULL

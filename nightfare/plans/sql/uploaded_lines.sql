WITH typed AS (
    SELECT hotel_id, line_no,
        list_transform(
            [considered_date, cf_occ_previous_year, no_rooms_previous_year, adr_previous_year][
                :if(adr_previous_year IS NULL AND no_rooms_previous_year IS NOT NULL, 3, 4)
            ],
            lambda cell: translate(coalesce(cell, ''), chr(13) || chr(10), '  ')
        ) AS typed_cells
    FROM prior_year
), saved AS (
    SELECT hotel_id, line_no,
        array_to_string(list_transform(typed_cells, lambda cell:
            if(contains(cell, '"'), '"' || replace(cell, '"', '""') || '"', cell)), ',') AS raw_line,
        flatten(list_transform(typed_cells, lambda cell:
            if(contains(cell, '"'), [cell], string_split(cell, ',')))) AS cells
    FROM typed
)
SELECT hotel_id, line_no, raw_line, len(cells)::INTEGER AS cell_count,
    cells[1] AS considered_date, cells[2] AS cf_occ_previous_year,
    cells[3] AS no_rooms_previous_year, cells[4] AS adr_previous_year
FROM saved

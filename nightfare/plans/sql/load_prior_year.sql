WITH cells AS (
    SELECT hotel_id, line_no,
        nullif(trim(considered_date, ' '), '') AS night,
        nullif(trim(cf_occ_previous_year, ' '), '') AS occupancy,
        nullif(trim(no_rooms_previous_year, ' '), '') AS rooms,
        nullif(trim(adr_previous_year, ' '), '') AS rate
    FROM {sheet_lines}
)
SELECT hotel_id, line_no,
    CASE
        WHEN night = 'considered_date' THEN 'header'
        WHEN coalesce(night, occupancy, rooms, rate) IS NULL THEN 'blank'
        WHEN NOT coalesce(
            regexp_full_match(night, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                AND year(try_cast(night AS DATE)) BETWEEN 1900 AND 2099,
            false
        ) THEN 'bad_date'
        WHEN NOT regexp_full_match(rooms, '[0-9]{1,9}')
            OR NOT regexp_full_match(occupancy, '[0-9]{1,9}(\.[0-9]+)?')
            OR NOT regexp_full_match(rate, '[0-9]{1,9}(\.[0-9]+)?') THEN 'bad_number'
        ELSE 'accepted'
    END AS outcome,
    if(outcome = 'accepted', try_cast(night AS DATE), NULL) AS considered_date,
    if(outcome = 'accepted', try_cast(occupancy AS DOUBLE), NULL) AS cf_occ_previous_year,
    if(outcome = 'accepted', try_cast(rooms AS BIGINT), NULL) AS no_rooms_previous_year,
    if(outcome = 'accepted', try_cast(rate AS DOUBLE), NULL) AS adr_previous_year
FROM cells

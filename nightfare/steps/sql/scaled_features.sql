SELECT * EXCLUDE (row_no)
FROM (SELECT row_no, hotel_id, considered_date, term, scaled FROM {terms_of_the_year})
PIVOT (max(scaled) FOR term IN (
    'cf_adr_by_room', 'adr_previous_year', 'cf_occ', 'revpar', 'cf_occ_previous_year',
    'cf_occ_previous_week', 'no_rooms', 'no_rooms_previous_year', 'days_prior'
))

SELECT feature.* REPLACE (
    sheet.no_rooms_previous_year AS no_rooms_previous_year,
    sheet.cf_occ_previous_year AS cf_occ_previous_year,
    sheet.adr_previous_year AS adr_previous_year
), line_no
FROM {pricing_features} feature
LEFT JOIN (FROM {sheet_figures} WHERE considered_date >= {today}) sheet
    USING (hotel_id, considered_date)

SELECT company_id, considered_date,
    max(cf_occ) FILTER (as_of = {today}) / 100 AS occupancy_rates,
    max(cf_occ) FILTER (as_of < {today}) / 100 AS occupancy_rates_past
FROM (SELECT DISTINCT company_id, considered_date FROM {whole_hotel_snapshots})
LEFT JOIN {pace_snapshots} USING (company_id, considered_date)
WHERE considered_date >= {today}
GROUP BY ALL

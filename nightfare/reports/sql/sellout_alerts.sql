SELECT id AS hotel_id, considered_date, created_date AS alerted_at, cf_occ / 100 AS occupancy,
    (considered_date - created_date::DATE)::INT AS lead_days
FROM {whole_hotel_snapshots}
JOIN hotels USING (company_id)
WHERE cf_occ >= 85 AND lead_days >= 3
QUALIFY row_number() OVER (PARTITION BY id, considered_date ORDER BY created_date, cf_occ DESC) = 1

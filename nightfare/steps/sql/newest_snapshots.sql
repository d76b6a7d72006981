SELECT *
FROM {two_year_snapshots}
QUALIFY rank() OVER (PARTITION BY company_id, considered_date ORDER BY created_date DESC) = 1

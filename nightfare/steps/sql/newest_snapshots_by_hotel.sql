SELECT hotels.id AS hotel_id, newest.* EXCLUDE (company_id)
FROM {newest_snapshots} newest
JOIN hotels ON hotels.company_id = newest.company_id

WITH known AS (
    SELECT company_id, considered_date + shift AS considered_date, part, no_rooms
    FROM {whole_hotel_snapshots}
    JOIN (VALUES ('now', 0, {today}), ('then', 364, {today} - 364), ('final', 364, {today}))
        lookups (part, shift, cutoff) ON created_date::DATE <= cutoff
    QUALIFY rank() OVER (
        PARTITION BY company_id, considered_date, part ORDER BY created_date DESC
    ) = 1
)
SELECT id AS hotel_id, considered_date,
    max(no_rooms) FILTER (part = 'now') AS rooms_now,
    max(no_rooms) FILTER (part = 'then') AS rooms_same_time,
    max(no_rooms) FILTER (part = 'final') AS rooms_final_last_year,
    rooms_now + rooms_final_last_year - rooms_same_time AS projected_rooms
FROM known
JOIN hotels USING (company_id)
WHERE considered_date >= {today} AND year(considered_date) = year({today})
GROUP BY 1, 2
HAVING rooms_now IS NOT NULL

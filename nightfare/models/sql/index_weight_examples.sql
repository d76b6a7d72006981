-- What the index weights are fitted to: each example's factors, by term name, and its label.
SELECT list(factor ORDER BY term) AS factors, any_value(adr / anchor) AS label
FROM {terms_of_the_year today=2024-06-01 clean_snapshots=snapshots_created_by_today}
JOIN (
    SELECT row_no, 0.4 * base_price + 0.5 * max_price + 0.1 * min_price AS anchor
    FROM {numbered_features today=2024-06-01 clean_snapshots=snapshots_created_by_today}
) USING (row_no)
JOIN {hotel_days} USING (hotel_id, considered_date)
WHERE considered_date >= DATE '2024-06-01' AND considered_date < {today} AND anchor > 0 AND adr > 0
GROUP BY row_no
HAVING count(factor) = 11

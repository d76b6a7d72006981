WITH booked AS (
    SELECT company_id, considered_date, lead_days, no_rooms AS booked
    FROM {whole_hotel_snapshots}
    JOIN (VALUES (1), (7), (14), (30), (60), (90)) leads (lead_days)
        ON considered_date - created_date::DATE >= lead_days
    QUALIFY row_number() OVER (
        PARTITION BY company_id, considered_date, lead_days
        ORDER BY created_date DESC, no_rooms DESC NULLS LAST
    ) = 1
)
SELECT hotel_id, (isodow(considered_date) - 1)::INT AS day_of_week, lead_days, count(*) AS nights,
    sum(booked)::BIGINT AS booked_rooms, sum(no_rooms)::BIGINT AS final_rooms,
    booked_rooms / final_rooms AS booked_share
FROM {hotel_days}
JOIN booked USING (company_id, considered_date)
WHERE considered_date < {today} AND no_rooms > 0 AND booked IS NOT NULL
GROUP BY 1, 2, 3

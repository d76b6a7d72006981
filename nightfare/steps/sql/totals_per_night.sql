SELECT hotel_id, stay_date AS considered_date, count(*) AS no_rooms,
    round(round(avg(rate), 6)) AS cf_adr_by_room, round(round(sum(rate), 6)) AS net_room_revenue
FROM {listed_facts}
JOIN {nights_slept} USING (booking_id, hotel_id)
GROUP BY ALL

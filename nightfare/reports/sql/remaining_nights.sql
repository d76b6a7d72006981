SELECT id AS hotel_id, room_type_id,
    {today} + unnest(range(make_date(year({today}) + 1, 1, 1) - {today}))::INT AS night
FROM hotels
WHERE room_type_id IS NOT NULL

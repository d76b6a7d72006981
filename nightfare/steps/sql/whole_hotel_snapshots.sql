SELECT *
FROM {clean_snapshots}
WHERE hotel_booking_room_type_id IS NULL
    AND company_id IS NOT NULL AND considered_date IS NOT NULL AND created_date IS NOT NULL

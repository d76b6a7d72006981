SELECT night.hotel_id, night.considered_date,
    count(*) FILTER (age < 7) AS days_7,
    sum(other.no_rooms) FILTER (age < 7) / sum(other.inventory_rooms) FILTER (age < 7)
        AS occupancy_7,
    sum(other.net_room_revenue) FILTER (age < 7) / sum(other.inventory_rooms) FILTER (age < 7)
        AS revpar_7,
    count(*) AS days_28,
    sum(other.no_rooms) / sum(other.inventory_rooms) AS occupancy_28,
    sum(other.net_room_revenue) / sum(other.inventory_rooms) AS revpar_28
FROM (SELECT *, unnest(range(28))::INT AS age FROM {measurable_days}) night
JOIN {measurable_days} other
    ON other.hotel_id = night.hotel_id AND other.considered_date = night.considered_date - age
GROUP BY 1, 2

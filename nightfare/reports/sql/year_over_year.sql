WITH partners AS (
    SELECT * FROM {measurable_days}
    WHERE year(considered_date) = year({today}) - 1
    QUALIFY considered_date = min(considered_date) OVER (
        PARTITION BY hotel_id, week(considered_date), isodow(considered_date)
    )
), months AS (
    SELECT night.hotel_id, date_trunc('month', night.considered_date)::DATE AS stay_month,
        count(*) AS paired_days,
        sum(night.no_rooms) / sum(night.inventory_rooms) AS occupancy,
        sum(partner.no_rooms) / sum(partner.inventory_rooms) AS occupancy_last_year,
        sum(night.net_room_revenue) / sum(night.inventory_rooms) AS revpar,
        sum(partner.net_room_revenue) / sum(partner.inventory_rooms) AS revpar_last_year
    FROM {measurable_days} night
    JOIN partners partner ON partner.hotel_id = night.hotel_id
        AND week(partner.considered_date) = week(night.considered_date)
        AND isodow(partner.considered_date) = isodow(night.considered_date)
    WHERE year(night.considered_date) = year({today})
    GROUP BY 1, 2
)
SELECT *, revpar / nullif(revpar_last_year, 0) AS revpar_ratio FROM months

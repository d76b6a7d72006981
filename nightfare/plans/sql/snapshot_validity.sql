WITH kept AS (
    SELECT * FROM {whole_hotel_snapshots}
    QUALIFY row_number() OVER (
        PARTITION BY company_id, considered_date, created_date
        ORDER BY cf_occ DESC NULLS LAST, net_room_revenue DESC NULLS LAST,
            no_rooms DESC NULLS LAST, inventory_rooms DESC NULLS LAST
    ) = 1
), starts AS (
    SELECT *, row_number() OVER night AS place,
        count(*) OVER (PARTITION BY company_id, considered_date) AS reports
    FROM kept
    WINDOW night AS (PARTITION BY company_id, considered_date ORDER BY created_date)
    QUALIFY place = 1
        OR no_rooms IS DISTINCT FROM lag(no_rooms) OVER night
        OR inventory_rooms IS DISTINCT FROM lag(inventory_rooms) OVER night
        OR net_room_revenue IS DISTINCT FROM lag(net_room_revenue) OVER night
)
SELECT company_id, considered_date, created_date AS valid_from,
    lead(created_date) OVER versions AS valid_to, no_rooms, inventory_rooms, net_room_revenue,
    coalesce(lead(place) OVER versions, reports + 1) - place AS snapshot_count
FROM starts
WINDOW versions AS (PARTITION BY company_id, considered_date ORDER BY created_date)

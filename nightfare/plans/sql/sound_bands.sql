SELECT room_type_id, base_date AS date_day, min_price, max_price, anchor_price
FROM {band_anchors}
WHERE anchor_price IS NOT NULL AND min_price <= max_price
QUALIFY row_number() OVER (
    PARTITION BY room_type_id, base_date ORDER BY base_price DESC, min_price DESC, max_price DESC
) = 1

SELECT *, 0.4 * base_price + 0.5 * max_price + 0.1 * min_price AS anchor_price FROM {clean_bands}

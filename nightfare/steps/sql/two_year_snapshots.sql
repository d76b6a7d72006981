SELECT * FROM {whole_hotel_snapshots} WHERE year({today}) - year(considered_date) IN (0, 1)

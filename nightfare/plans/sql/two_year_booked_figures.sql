SELECT * FROM {stay_night_kpis} WHERE year({today}) - year(considered_date) IN (0, 1)

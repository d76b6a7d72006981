SELECT * FROM {clean_history} WHERE date_day >= {today} AND year(date_day) = year({today})

SELECT * FROM {calendar_days} WHERE year = year({today})

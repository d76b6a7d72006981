SELECT * FROM prior_year

SELECT * EXCLUDE (outcome) FROM {load_prior_year} WHERE outcome = 'accepted'

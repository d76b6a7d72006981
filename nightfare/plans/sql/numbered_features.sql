SELECT *, row_number() OVER (ORDER BY feature) AS row_no FROM {pricing_features} feature

-- The event coefficients with NaN as null.
SELECT power, if(isnan(coefficient), NULL, coefficient) AS coefficient FROM event_coefficients

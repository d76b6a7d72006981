-- The booking charges with NaN as null.
SELECT hotel_booking_id, if(isnan(total_price), NULL, total_price) AS total_price
FROM booking_prices

-- Each ride's first fare.
SELECT ride_id, seq, taxi_id, driver_id, start_time, payment_type, tip, tolls, total_fare
FROM ride_fares
QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY seq) = 1

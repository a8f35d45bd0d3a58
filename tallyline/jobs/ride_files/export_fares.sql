-- The fares as they read back from fare files.
SELECT
    ride_id, taxi_id, driver_id,
    make_timestamp(epoch_us(start_time))::VARCHAR AS start_time,
    coalesce(payment_type, '') AS payment_type,
    if(isfinite(tip), tip, 0) AS tip,
    if(isfinite(tolls), tolls, 0) AS tolls,
    total_fare
FROM ride_fares
WHERE driver_id IS NOT NULL AND isfinite(total_fare) AND NOT regexp_matches(coalesce(payment_type, ''), '[,\r\n]')

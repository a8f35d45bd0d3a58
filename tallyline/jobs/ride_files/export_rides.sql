-- The ride events as they read back from ride files.
SELECT
    ride_id,
    if(is_start, 'START', 'END') AS kind,
    make_timestamp(epoch_us(if(is_start, start_time, end_time)))::VARCHAR AS first_time,
    make_timestamp(epoch_us(if(is_start, end_time, start_time)))::VARCHAR AS second_time,
    if(isfinite(start_lon), start_lon, 0) AS start_lon,
    if(isfinite(start_lat), start_lat, 0) AS start_lat,
    if(isfinite(end_lon), end_lon, 0) AS end_lon,
    if(isfinite(end_lat), end_lat, 0) AS end_lat,
    passenger_cnt, taxi_id, driver_id
FROM ride_events
WHERE passenger_cnt IS NOT NULL AND driver_id IS NOT NULL

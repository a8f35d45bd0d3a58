-- The rides whose records are missing, repeated or in disagreement.
WITH records AS (
    SELECT ride_id, taxi_id, driver_id, start_time, if(is_start, 'start', 'end') AS kind FROM ride_events
    UNION ALL SELECT ride_id, taxi_id, driver_id, start_time, 'fare' FROM ride_fares
)
SELECT
    ride_id,
    count(*) FILTER (WHERE kind = 'start') AS start_rows,
    count(*) FILTER (WHERE kind = 'end') AS end_rows,
    count(*) FILTER (WHERE kind = 'fare') AS fare_rows,
    count(DISTINCT taxi_id) AS taxis,
    count(DISTINCT driver_id) AS drivers,
    count(DISTINCT start_time) AS start_times
FROM records
GROUP BY ride_id
HAVING [start_rows, end_rows, fare_rows, taxis, drivers, start_times] <> [1, 1, 1, 1, 1, 1]

-- Each ride's earliest event and number of records.
WITH timed AS (
    SELECT *, if(is_start, start_time, end_time) AS event_time FROM ride_events
)
SELECT
    ride_id, seq, is_start, event_time, taxi_id, driver_id, passenger_cnt,
    count(*) OVER (PARTITION BY ride_id) AS records
FROM timed
QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY event_time, is_start DESC, seq) = 1

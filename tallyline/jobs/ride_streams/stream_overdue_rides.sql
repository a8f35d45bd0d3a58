-- The rides that had not ended two hours after their pickup.
WITH pickups AS (
    FROM ride_events WHERE is_start QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY seq) = 1
),
ends AS (
    SELECT ride_id, arg_min(end_time, seq) AS ended FROM ride_events WHERE NOT is_start GROUP BY ride_id
)
SELECT
    ride_id, taxi_id, start_time,
    to_timestamp(epoch(start_time) + 7200) AS deadline,
    if(ended IS NULL, 'no_end', 'too_long') AS reason
FROM pickups LEFT JOIN ends USING (ride_id)
WHERE ended IS NULL OR ended > deadline

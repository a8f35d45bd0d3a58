-- Each driver's shifts, with the time driven and the takings.
WITH trips AS (
    SELECT *, (epoch(end_time) - epoch(start_time))::BIGINT AS seconds
    FROM ride_events
    WHERE NOT is_start
    QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY seq) = 1
),
fares AS (
    FROM ride_fares QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY seq) = 1
),
marked AS (
    SELECT *, coalesce(epoch(start_time) - epoch(max(end_time) OVER earlier) > 3600, true) AS opens
    FROM trips
    WHERE driver_id IS NOT NULL AND seconds >= 0
    WINDOW earlier AS (
        PARTITION BY driver_id ORDER BY start_time, ride_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY driver_id ORDER BY start_time, ride_id) AS shift_no FROM marked
)
SELECT
    numbered.driver_id,
    min(numbered.start_time) AS shift_start,
    max(end_time) AS shift_end,
    count(*) AS trips,
    sum(seconds)::BIGINT AS driven_seconds,
    sum(if(isfinite(total_fare), total_fare, 0)::DOUBLE) AS revenue
FROM numbered LEFT JOIN fares USING (ride_id)
GROUP BY numbered.driver_id, shift_no

-- The rides and passengers under way at every full minute.
WITH trips AS (
    SELECT *, (epoch(end_time) - epoch(start_time))::BIGINT AS seconds
    FROM ride_events
    WHERE NOT is_start
    QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY seq) = 1
),
under_way AS (
    SELECT
        passenger_cnt,
        unnest(range(ceil(epoch(start_time) / 60)::BIGINT, ceil(epoch(end_time) / 60)::BIGINT)) AS minute_no
    FROM trips
    WHERE seconds BETWEEN 1 AND 86400
)
SELECT
    to_timestamp(minute_no * 60) AS minute_start,
    count(*) AS rides,
    sum(coalesce(passenger_cnt, 0))::BIGINT AS passengers
FROM under_way
GROUP BY minute_no

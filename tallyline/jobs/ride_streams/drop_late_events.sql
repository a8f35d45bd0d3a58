-- The timely and the late ride events per 10 seconds.
WITH timed AS (
    SELECT *, if(is_start, start_time, end_time) AS event_time FROM ride_events
),
judged AS (
    SELECT
        floor(epoch(event_time) / 10) * 10 AS start_s,
        ceil((start_s + 10 + 100) / 100) * 100 <= epoch(received_at) AS is_late
    FROM timed
)
SELECT
    to_timestamp(start_s) AS window_start,
    count(*) FILTER (WHERE NOT is_late) AS events,
    count(*) FILTER (WHERE is_late) AS late_events
FROM judged
GROUP BY start_s

-- How many ride events lag behind by more than each candidate delay.
WITH timed AS (
    SELECT *, if(is_start, start_time, end_time) AS event_time FROM ride_events
),
lags AS (
    SELECT greatest(epoch(max(event_time) OVER earlier) - epoch(event_time), 0)::BIGINT AS lag_s
    FROM timed
    WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT
    allowed_delay_s,
    count(lag_s) AS events,
    count(*) FILTER (WHERE lag_s > allowed_delay_s) AS behind_events,
    coalesce(max(lag_s), 0) AS max_lag_s
FROM (SELECT unnest([0, 10, 30, 60, 100, 300, 900, 3600]) AS allowed_delay_s) LEFT JOIN lags ON true
GROUP BY allowed_delay_s

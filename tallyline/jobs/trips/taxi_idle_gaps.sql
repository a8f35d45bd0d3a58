-- Each taxi's overlaps, idle time and breaks between trips.
WITH trips AS (
    SELECT *, (epoch(end_time) - epoch(start_time))::BIGINT AS seconds
    FROM ride_events
    WHERE NOT is_start
    QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY seq) = 1
),
gaps AS (
    SELECT
        taxi_id,
        epoch(start_time) - epoch(lag(end_time) OVER (PARTITION BY taxi_id ORDER BY start_time, ride_id)) AS gap
    FROM trips
    WHERE seconds >= 0
)
SELECT
    taxi_id,
    count(*) AS trips,
    count(*) FILTER (WHERE gap < 0) AS overlap_count,
    count(*) FILTER (WHERE gap BETWEEN 0 AND 3600) AS idle_gaps,
    coalesce(sum(gap) FILTER (WHERE gap BETWEEN 0 AND 3600), 0)::BIGINT AS idle_seconds,
    count(*) FILTER (WHERE gap > 3600) AS breaks
FROM gaps
GROUP BY taxi_id

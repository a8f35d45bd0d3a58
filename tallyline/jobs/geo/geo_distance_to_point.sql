-- Each ride event's legacy distance from the busiest taxi rank.
WITH points AS (
    SELECT
        *,
        if(is_start, start_time, end_time) AS event_time,
        if(is_start, start_lon, end_lon) AS lon,
        if(is_start, start_lat, end_lat) AS lat
    FROM ride_events
),
offsets AS (
    SELECT *, lon::DOUBLE - '-73.9857'::FLOAT AS dlon, lat::DOUBLE - '40.7484'::FLOAT AS dlat FROM points
)
SELECT
    seq, ride_id, is_start,
    CASE WHEN isfinite(lon) AND isfinite(lat)
        THEN 110.25 * sqrt(dlat ^ 2 + (dlon * cos(lat::DOUBLE)) ^ 2)
    END AS distance_km
FROM offsets

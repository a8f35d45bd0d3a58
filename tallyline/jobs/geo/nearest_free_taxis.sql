-- The ten free taxis nearest to the busiest taxi rank at one moment.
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
),
latest AS (
    FROM offsets
    WHERE event_time <= TIMESTAMPTZ '2024-03-08 18:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY taxi_id ORDER BY event_time DESC, is_start, seq DESC) = 1
),
free AS (
    SELECT taxi_id, end_time AS free_since, 110.25 * sqrt(dlat ^ 2 + (dlon * cos(lat::DOUBLE)) ^ 2) AS distance_km
    FROM latest
    WHERE NOT is_start AND isfinite(lon) AND isfinite(lat)
)
SELECT row_number() OVER (ORDER BY distance_km, taxi_id)::INT AS place, * FROM free QUALIFY place <= 10

-- The distance that each taxi covers with passengers and without.
WITH trips AS (
    SELECT
        taxi_id, ride_id, start_time, end_time,
        start_lon::DOUBLE AS lon0, start_lat::DOUBLE AS lat0, end_lon::DOUBLE AS lon1, end_lat::DOUBLE AS lat1,
        lon0 BETWEEN -74.05 AND -73.7 AND lat0 BETWEEN 40.5 AND 41 AS starts_inside,
        lon1 BETWEEN -74.05 AND -73.7 AND lat1 BETWEEN 40.5 AND 41 AS ends_inside
    FROM ride_events
    WHERE NOT is_start
    QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY seq) = 1
),
legs AS (
    SELECT
        *,
        lon0 - lag(lon1) OVER in_order AS dlon,
        lat0 - lag(lat1) OVER in_order AS dlat,
        starts_inside AND lag(ends_inside) OVER in_order
            AND epoch(start_time) - epoch(lag(end_time) OVER in_order) BETWEEN 0 AND 3600 AS is_empty_leg
    FROM trips
    WHERE end_time >= start_time
    WINDOW in_order AS (PARTITION BY taxi_id ORDER BY start_time, ride_id)
)
SELECT
    taxi_id,
    110.25 * sum(
        if(starts_inside AND ends_inside, sqrt((lat1 - lat0) ^ 2 + ((lon1 - lon0) * cos(radians(lat1))) ^ 2), 0)
    ) AS occupied_km,
    count(*) FILTER (WHERE is_empty_leg) AS empty_legs,
    110.25 * sum(if(is_empty_leg, sqrt(dlat ^ 2 + (dlon * cos(radians(lat0))) ^ 2), 0)) AS empty_km
FROM legs
GROUP BY taxi_id

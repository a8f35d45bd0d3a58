-- The speed of traffic at each hour of the day in each compass direction.
WITH trips AS (
    SELECT *, (epoch(end_time) - epoch(start_time))::BIGINT AS seconds
    FROM ride_events
    WHERE NOT is_start
    QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY seq) = 1
),
city_trips AS (
    SELECT
        *,
        110.25 * (end_lat::DOUBLE - start_lat) AS north,
        110.25 * (end_lon::DOUBLE - start_lon) * cos(radians(end_lat::DOUBLE)) AS east
    FROM trips
    WHERE start_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND start_lat::DOUBLE BETWEEN 40.5 AND 41
        AND end_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND end_lat::DOUBLE BETWEEN 40.5 AND 41
)
SELECT
    hour(make_timestamp(epoch_us(start_time)))::INT AS hour_of_day,
    if(abs(north) >= abs(east), if(north > 0, 'N', 'S'), if(east > 0, 'E', 'W')) AS direction,
    count(*) AS trips,
    sum(sqrt(north ^ 2 + east ^ 2)) AS total_km,
    total_km / (sum(seconds) / 3600) AS speed_kmh
FROM city_trips
WHERE seconds BETWEEN 1 AND 7200 AND (north <> 0 OR east <> 0)
GROUP BY hour_of_day, direction

-- Each trip's legacy and corrected length.
WITH trips AS (
    SELECT *, (epoch(end_time) - epoch(start_time))::BIGINT AS seconds
    FROM ride_events
    WHERE NOT is_start
    QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY seq) = 1
),
city_trips AS (
    SELECT *, end_lon::DOUBLE - start_lon AS dlon, end_lat::DOUBLE - start_lat AS dlat
    FROM trips
    WHERE start_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND start_lat::DOUBLE BETWEEN 40.5 AND 41
        AND end_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND end_lat::DOUBLE BETWEEN 40.5 AND 41
)
SELECT
    ride_id,
    110.25 * sqrt(dlat ^ 2 + (dlon * cos(end_lat::DOUBLE)) ^ 2) AS distance_km,
    110.25 * sqrt(dlat ^ 2 + (dlon * cos(radians(end_lat::DOUBLE))) ^ 2) AS corrected_km
FROM city_trips

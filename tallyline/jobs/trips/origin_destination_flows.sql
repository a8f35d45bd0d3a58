-- Trips, passengers and mean travel time between each pair of cells.
WITH trips AS (
    SELECT *, (epoch(end_time) - epoch(start_time))::BIGINT AS seconds
    FROM ride_events
    WHERE NOT is_start
    QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY seq) = 1
),
city_trips AS (
    SELECT
        *,
        (floor((74.05 - abs(start_lon::DOUBLE)) / 0.0014)
            + 250 * floor((41 - start_lat::DOUBLE) / 0.00125))::INT AS from_cell,
        (floor((74.05 - abs(end_lon::DOUBLE)) / 0.0014)
            + 250 * floor((41 - end_lat::DOUBLE) / 0.00125))::INT AS to_cell
    FROM trips
    WHERE start_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND start_lat::DOUBLE BETWEEN 40.5 AND 41
        AND end_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND end_lat::DOUBLE BETWEEN 40.5 AND 41
)
SELECT
    from_cell, to_cell, count(*) AS trips, sum(coalesce(passenger_cnt, 0))::BIGINT AS passengers,
    avg(seconds) AS mean_seconds
FROM city_trips
WHERE seconds > 0
GROUP BY ALL

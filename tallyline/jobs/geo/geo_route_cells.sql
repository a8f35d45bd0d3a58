-- The cells along each trip, by the legacy walk.
WITH RECURSIVE trips AS (
    SELECT *, (epoch(end_time) - epoch(start_time))::BIGINT AS seconds
    FROM ride_events
    WHERE NOT is_start
    QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY seq) = 1
),
city_trips AS (
    SELECT
        ride_id,
        passenger_cnt,
        floor((74.05 - abs(start_lon::DOUBLE)) / 0.0014) AS from_x,
        floor((41 - start_lat::DOUBLE) / 0.00125) AS from_y,
        floor((74.05 - abs(end_lon::DOUBLE)) / 0.0014) AS to_x,
        floor((41 - end_lat::DOUBLE) / 0.00125) AS to_y
    FROM trips
    WHERE start_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND start_lat::DOUBLE BETWEEN 40.5 AND 41
        AND end_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND end_lat::DOUBLE BETWEEN 40.5 AND 41
),
ends AS (
    SELECT
        ride_id,
        passenger_cnt,
        least(from_x, to_x) AS x0,
        if(from_x <= to_x, from_y, to_y) AS y0,
        greatest(from_x, to_x) AS x1,
        if(from_x <= to_x, to_y, from_y) AS y1,
        (y1 - y0) / (x1 - x0 + 1e-8) AS slope,
        if(slope > 0, 1, -1) AS way
    FROM city_trips
),
walk AS (
    SELECT *, 0 AS step, x0 AS x, y0 AS y FROM ends
    UNION ALL
    SELECT
        * EXCLUDE (step, x, y, ahead),
        step + 1,
        x + CASE WHEN abs(ahead) < 0.05 THEN if(slope > 0, 1, 2) WHEN ahead < 0 THEN 1 ELSE 0 END,
        y + CASE WHEN abs(ahead) < 0.05 OR ahead > 0 THEN way ELSE 0 END
    FROM (SELECT *, ((x - x0 + 0.5) * slope + y0 - 0.5 * way - y) * way AS ahead FROM walk WHERE x < x1 OR y <> y1)
)
SELECT ride_id, step, (x + 250 * y)::INT AS cell_id FROM walk

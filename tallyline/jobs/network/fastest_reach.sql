-- The least time, and the legs that it takes, from the busiest taxi rank to each cell.
WITH RECURSIVE trips AS (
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
),
moves AS (
    SELECT from_cell, to_cell, min(seconds) AS seconds, 1 AS leg
    FROM city_trips
    WHERE seconds > 0
    GROUP BY from_cell, to_cell
    UNION SELECT to_cell, to_cell, 0, 0 FROM city_trips
    UNION SELECT 50295, 50295, 0, 0
),
paths AS (
    SELECT 0 AS iteration, 50295 AS cell_id, [0, 0, 1]::BIGINT[] AS seconds_legs_improved
    UNION ALL
    SELECT iteration + 1, to_cell, min([seconds_legs_improved[1] + seconds, seconds_legs_improved[2] + leg, leg])
    FROM (FROM paths QUALIFY max(seconds_legs_improved[3]) OVER () = 1) JOIN moves ON cell_id = from_cell
    GROUP BY iteration, to_cell
)
SELECT cell_id, seconds_legs_improved[1] AS best_seconds, seconds_legs_improved[2]::INT AS legs
FROM paths
QUALIFY iteration = max(iteration) OVER ()

-- Each cell's PageRank after twenty iterations over the trips.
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
cells AS (
    SELECT from_cell AS cell_id FROM city_trips UNION SELECT to_cell FROM city_trips
),
moves AS (
    SELECT from_cell, to_cell, 1 / count(*) OVER (PARTITION BY from_cell) AS share, 0 AS stranded FROM city_trips
    UNION ALL
    SELECT cell_id, cell_id, 0, (cell_id NOT IN (SELECT from_cell FROM city_trips))::INT FROM cells
),
scores AS (
    SELECT 0 AS iteration, cell_id, 1 / count(*) OVER () AS score FROM cells
    UNION ALL
    SELECT
        iteration + 1,
        to_cell,
        0.85 * sum(score * share) + (0.15 + 0.85 * sum(sum(score * stranded)) OVER ()) / count(*) OVER ()
    FROM scores JOIN moves ON cell_id = from_cell
    WHERE iteration < 20
    GROUP BY iteration, to_cell
)
SELECT cell_id, score FROM scores WHERE iteration = 20

-- Each busy cell with the connected hotspot that it belongs to.
WITH RECURSIVE pickups AS (
    FROM ride_events WHERE is_start QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY seq) = 1
),
city_pickups AS (
    SELECT
        *,
        (floor((74.05 - abs(start_lon::DOUBLE)) / 0.0014)
            + 250 * floor((41 - start_lat::DOUBLE) / 0.00125))::INT AS cell_id
    FROM pickups
    WHERE start_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND start_lat::DOUBLE BETWEEN 40.5 AND 41
),
cells AS (
    SELECT cell_id, count(*) AS pickups FROM city_pickups GROUP BY cell_id
),
busy AS (
    FROM cells WHERE pickups >= (SELECT avg(pickups) FROM cells)
),
touching AS (
    SELECT cell_id, other
    FROM (SELECT cell_id, cell_id + unnest([-251, -250, -249, -1, 1, 249, 250, 251]) AS other FROM busy)
    WHERE other IN (SELECT cell_id FROM busy) AND abs(cell_id % 250 - other % 250) <= 1
),
reached AS (
    SELECT cell_id, cell_id AS origin
    FROM busy
    WHERE cell_id NOT IN (SELECT cell_id FROM touching WHERE other < cell_id)
    UNION
    SELECT other, origin FROM reached JOIN touching USING (cell_id)
),
placed AS (
    SELECT cell_id, min(origin) AS region_id FROM reached GROUP BY cell_id
)
SELECT
    cell_id, pickups, region_id,
    count(*) OVER (PARTITION BY region_id) AS region_cells,
    sum(pickups) OVER (PARTITION BY region_id)::BIGINT AS region_pickups
FROM busy JOIN placed USING (cell_id)

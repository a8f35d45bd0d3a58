-- Pickups and drop-offs per cell, placed at the cell's centre.
WITH points AS (
    SELECT
        *,
        if(is_start, start_time, end_time) AS event_time,
        if(is_start, start_lon, end_lon) AS lon,
        if(is_start, start_lat, end_lat) AS lat
    FROM ride_events
),
firsts AS (
    FROM points QUALIFY row_number() OVER (PARTITION BY ride_id, is_start ORDER BY seq) = 1
),
binned AS (
    SELECT
        is_start,
        (floor((74.05 - abs(lon::DOUBLE)) / 0.0014) + 250 * floor((41 - lat::DOUBLE) / 0.00125))::INT AS cell_id
    FROM firsts
    WHERE lon::DOUBLE BETWEEN -74.05 AND -73.7 AND lat::DOUBLE BETWEEN 40.5 AND 41
)
SELECT
    cell_id,
    (-(74.05 - 0.0014::DOUBLE * (cell_id % 250) - 0.0007))::FLOAT AS center_lon,
    (41 - 0.00125::DOUBLE * (cell_id // 250) - 0.000625)::FLOAT AS center_lat,
    count(*) FILTER (WHERE is_start) AS pickups,
    count(*) FILTER (WHERE NOT is_start) AS dropoffs
FROM binned
GROUP BY cell_id

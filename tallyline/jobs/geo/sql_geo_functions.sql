-- Each drop-off's cell and that cell's centre.
WITH binned AS (
    SELECT
        seq,
        coalesce(end_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND end_lat::DOUBLE BETWEEN 40.5 AND 41, false) AS inside,
        CASE WHEN inside
            THEN (floor((74.05 - abs(end_lon::DOUBLE)) / 0.0014) + 250 * floor((41 - end_lat::DOUBLE) / 0.00125))::INT
        END AS cell_id
    FROM ride_events
    WHERE NOT is_start
)
SELECT
    seq, inside, cell_id,
    (-(74.05 - 0.0014::DOUBLE * (cell_id % 250) - 0.0007))::FLOAT AS center_lon,
    (41 - 0.00125::DOUBLE * (cell_id // 250) - 0.000625)::FLOAT AS center_lat
FROM binned

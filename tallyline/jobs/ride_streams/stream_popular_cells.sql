-- Every 5 minutes, the three busiest pickup and drop-off cells of the last 15 minutes.
WITH points AS (
    SELECT
        *,
        if(is_start, start_time, end_time) AS event_time,
        if(is_start, start_lon, end_lon) AS lon,
        if(is_start, start_lat, end_lat) AS lat
    FROM ride_events
),
counts AS (
    SELECT
        to_timestamp((floor(epoch(event_time) / 300) - back) * 300) AS window_start,
        is_start,
        (floor((74.05 - abs(lon::DOUBLE)) / 0.0014) + 250 * floor((41 - lat::DOUBLE) / 0.00125))::INT AS cell_id,
        count(*) AS events
    FROM (SELECT *, unnest(range(3)) AS back FROM points)
    WHERE lon::DOUBLE BETWEEN -74.05 AND -73.7 AND lat::DOUBLE BETWEEN 40.5 AND 41
    GROUP BY ALL
)
SELECT
    window_start,
    is_start,
    row_number() OVER (PARTITION BY window_start, is_start ORDER BY events DESC, cell_id)::INT AS place,
    cell_id,
    events
FROM counts
QUALIFY place <= 3

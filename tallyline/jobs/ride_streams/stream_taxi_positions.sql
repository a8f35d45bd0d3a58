-- Each taxi's last known state and cell.
WITH points AS (
    SELECT
        *,
        if(is_start, start_time, end_time) AS event_time,
        if(is_start, start_lon, end_lon) AS lon,
        if(is_start, start_lat, end_lat) AS lat
    FROM ride_events
)
SELECT
    taxi_id, ride_id, event_time, is_start AS occupied,
    CASE WHEN lon::DOUBLE BETWEEN -74.05 AND -73.7 AND lat::DOUBLE BETWEEN 40.5 AND 41
        THEN (floor((74.05 - abs(lon::DOUBLE)) / 0.0014) + 250 * floor((41 - lat::DOUBLE) / 0.00125))::INT
    END AS cell_id
FROM points
QUALIFY row_number() OVER (PARTITION BY taxi_id ORDER BY event_time DESC, is_start, seq DESC) = 1

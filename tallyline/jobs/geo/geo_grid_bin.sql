-- Each ride event's cell of the city grid.
WITH points AS (
    SELECT
        *,
        if(is_start, start_time, end_time) AS event_time,
        if(is_start, start_lon, end_lon) AS lon,
        if(is_start, start_lat, end_lat) AS lat
    FROM ride_events
)
SELECT
    seq,
    ride_id,
    coalesce(lon::DOUBLE BETWEEN -74.05 AND -73.7 AND lat::DOUBLE BETWEEN 40.5 AND 41, false) AS inside,
    CASE WHEN abs(lon) <= 180 AND abs(lat) <= 180
        THEN try_cast(floor((74.05 - abs(lon::DOUBLE)) / 0.0014) + 250 * floor((41 - lat::DOUBLE) / 0.00125) AS INT)
    END AS cell_id
FROM points

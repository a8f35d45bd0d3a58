-- The ride events that start and end in the city.
SELECT seq, ride_id, is_start, start_lon, start_lat, end_lon, end_lat
FROM ride_events
WHERE start_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND start_lat::DOUBLE BETWEEN 40.5 AND 41
    AND end_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND end_lat::DOUBLE BETWEEN 40.5 AND 41

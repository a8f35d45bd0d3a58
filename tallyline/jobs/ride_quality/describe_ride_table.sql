-- The columns of the ride events, with their types and numbers of nulls.
WITH described (column_no, column_name, data_type, row_count, filled) AS (
    SELECT 1, 'seq', 'bigint', count(*), count(seq) FROM ride_events
    UNION ALL SELECT 2, 'ride_id', 'bigint', count(*), count(ride_id) FROM ride_events
    UNION ALL SELECT 3, 'is_start', 'boolean', count(*), count(is_start) FROM ride_events
    UNION ALL SELECT 4, 'start_time', 'timestamp', count(*), count(start_time) FROM ride_events
    UNION ALL SELECT 5, 'end_time', 'timestamp', count(*), count(end_time) FROM ride_events
    UNION ALL SELECT 6, 'start_lon', 'float', count(*), count(start_lon) FROM ride_events
    UNION ALL SELECT 7, 'start_lat', 'float', count(*), count(start_lat) FROM ride_events
    UNION ALL SELECT 8, 'end_lon', 'float', count(*), count(end_lon) FROM ride_events
    UNION ALL SELECT 9, 'end_lat', 'float', count(*), count(end_lat) FROM ride_events
    UNION ALL SELECT 10, 'passenger_cnt', 'smallint', count(*), count(passenger_cnt) FROM ride_events
    UNION ALL SELECT 11, 'taxi_id', 'bigint', count(*), count(taxi_id) FROM ride_events
    UNION ALL SELECT 12, 'driver_id', 'bigint', count(*), count(driver_id) FROM ride_events
    UNION ALL SELECT 13, 'received_at', 'timestamp', count(*), count(received_at) FROM ride_events
)
SELECT column_no, column_name, data_type, row_count, row_count - filled AS null_count FROM described

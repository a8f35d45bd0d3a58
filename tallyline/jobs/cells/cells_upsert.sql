-- The latest status, driver and passenger count received for each ride, as cells.
WITH cells AS (
    SELECT *, 'cf1' AS family, 'status' AS qualifier, if(is_start, 'START', 'END') AS cell_value FROM ride_events
    UNION ALL SELECT *, 'cf1', 'driver', driver_id::VARCHAR FROM ride_events
    UNION ALL SELECT *, 'cf2', 'passengers', passenger_cnt::VARCHAR FROM ride_events
)
SELECT ride_id::VARCHAR AS row_key, family, qualifier, floor(epoch_us(received_at) / 1000)::BIGINT AS ts_ms, cell_value
FROM cells
WHERE cell_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts_ms DESC, seq DESC) = 1

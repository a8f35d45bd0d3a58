-- The latest taxi, ride, payment and start time of each driver and day, as cells.
WITH writes AS (
    SELECT seq, driver_id, start_time, received_at, 'cf1' AS family, 'taxi' AS qualifier, taxi_id::VARCHAR AS cell_value
    FROM ride_events
    UNION ALL SELECT seq, driver_id, start_time, received_at, 'cf1', 'ride', ride_id::VARCHAR FROM ride_events
    UNION ALL SELECT seq, driver_id, start_time, received_at, 'cf2', 'payment', payment_type FROM ride_fares
    UNION ALL
    SELECT seq, driver_id, start_time, received_at, 'cf3', 'start', make_timestamp(epoch_us(start_time))::VARCHAR
    FROM ride_fares
)
SELECT
    driver_id || '#' || make_timestamp(epoch_us(start_time))::DATE AS row_key, family, qualifier,
    (epoch_us(received_at) - (epoch_us(received_at) % 1000 + 1000) % 1000) // 1000 AS ts_ms, cell_value
FROM writes
WHERE driver_id IS NOT NULL AND cell_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts_ms DESC, seq DESC) = 1

-- One text cell per non-null mapped field of each fare.
WITH cells AS (
    SELECT *, 'cf1' AS family, 'taxi' AS qualifier, taxi_id::VARCHAR AS cell_value FROM ride_fares
    UNION ALL SELECT *, 'cf1', 'driver', driver_id::VARCHAR FROM ride_fares
    UNION ALL SELECT *, 'cf2', 'payment', payment_type FROM ride_fares
    UNION ALL SELECT *, 'cf3', 'start', make_timestamp(epoch_us(start_time))::VARCHAR FROM ride_fares
)
SELECT
    seq,
    ride_id::VARCHAR AS row_key,
    family,
    qualifier,
    floor(epoch_us(received_at) / 1000)::BIGINT AS ts_ms,
    cell_value
FROM cells
WHERE cell_value IS NOT NULL

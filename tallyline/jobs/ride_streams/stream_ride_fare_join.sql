-- Every pickup, with its ride's fare if their start times agree within 100 seconds.
WITH pickups AS (
    FROM ride_events WHERE is_start QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY seq) = 1
),
fares AS (
    FROM ride_fares QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY seq) = 1
)
SELECT
    pickups.ride_id, pickups.start_time, pickups.taxi_id, passenger_cnt,
    fares.ride_id IS NOT NULL AS matched,
    payment_type, tip, total_fare
FROM pickups LEFT JOIN fares
    ON pickups.ride_id = fares.ride_id AND abs(epoch(pickups.start_time) - epoch(fares.start_time)) <= 100

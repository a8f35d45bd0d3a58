-- For each trip in the box, the nearest in time of other taxis' trips with nearly the same pickup and drop-off.
WITH trips AS (
    SELECT * FROM ride_events WHERE NOT is_start QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY seq) = 1
),
placed AS (
    SELECT
        ride_id, taxi_id, epoch(start_time)::BIGINT AS start_s,
        floor((74.05 - abs(start_lon::DOUBLE)) / 0.0014) AS x0, floor((41 - start_lat::DOUBLE) / 0.00125) AS y0,
        floor((74.05 - abs(end_lon::DOUBLE)) / 0.0014) AS x1, floor((41 - end_lat::DOUBLE) / 0.00125) AS y1
    FROM trips
    WHERE start_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND start_lat::DOUBLE BETWEEN 40.5 AND 41
        AND end_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND end_lat::DOUBLE BETWEEN 40.5 AND 41
),
matches AS (
    SELECT own.ride_id, other.ride_id AS partner_ride_id, abs(own.start_s - other.start_s) AS gap_seconds
    FROM placed AS own JOIN placed AS other ON other.start_s BETWEEN own.start_s - 600 AND own.start_s + 600
    WHERE own.taxi_id != other.taxi_id
        AND greatest(abs(own.x0 - other.x0), abs(own.y0 - other.y0), abs(own.x1 - other.x1), abs(own.y1 - other.y1)) <= 2
    QUALIFY row_number() OVER (PARTITION BY own.ride_id ORDER BY gap_seconds, partner_ride_id) = 1
)
SELECT ride_id, partner_ride_id, gap_seconds FROM placed LEFT JOIN matches USING (ride_id)

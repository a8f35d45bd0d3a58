-- The taxi's running number of fares and takings after every fare.
WITH fares AS (
    FROM ride_fares QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY seq) = 1
)
SELECT
    seq,
    taxi_id,
    count(*) OVER so_far AS running_fares,
    sum(if(isfinite(total_fare), total_fare, 0)::DOUBLE) OVER so_far AS running_total
FROM fares
WINDOW so_far AS (PARTITION BY taxi_id ORDER BY seq)

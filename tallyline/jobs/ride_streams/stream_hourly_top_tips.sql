-- The three drivers with the most tips in each hour.
WITH fares AS (
    FROM ride_fares QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY seq) = 1
),
totals AS (
    SELECT
        to_timestamp(floor(epoch(start_time) / 3600) * 3600) AS window_start,
        driver_id,
        sum(round(if(isfinite(tip), tip, 0)::DOUBLE * 100))::BIGINT AS tip_cents,
        count(*) AS fares
    FROM fares
    WHERE driver_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY tip_cents DESC, driver_id)::INT AS place,
    driver_id, tip_cents, fares
FROM totals
QUALIFY place <= 3

-- Each driver's fares, tips and tolls per day.
WITH fares AS (
    FROM ride_fares QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY seq) = 1
)
SELECT
    driver_id,
    make_timestamp(epoch_us(start_time))::DATE AS ride_date,
    count(*) AS fares,
    count(DISTINCT taxi_id) AS taxis,
    sum(if(isfinite(total_fare), total_fare, 0)::DOUBLE) AS revenue,
    sum(if(isfinite(tip), tip, 0)::DOUBLE) AS tips,
    sum(if(isfinite(tolls), tolls, 0)::DOUBLE) AS tolls,
    avg(if(payment_type = 'CRD', 1, 0)) AS card_share
FROM fares
GROUP BY driver_id, ride_date

-- The three pickup cells with the most revenue at each hour of the day.
WITH pickups AS (
    FROM ride_events WHERE is_start QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY seq) = 1
),
city_pickups AS (
    SELECT
        *,
        (floor((74.05 - abs(start_lon::DOUBLE)) / 0.0014)
            + 250 * floor((41 - start_lat::DOUBLE) / 0.00125))::INT AS cell_id
    FROM pickups
    WHERE start_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND start_lat::DOUBLE BETWEEN 40.5 AND 41
),
fares AS (
    FROM ride_fares QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY seq) = 1
),
revenue AS (
    SELECT
        hour(make_timestamp(epoch_us(city_pickups.start_time)))::INT AS hour_of_day,
        cell_id,
        count(*) AS rides,
        sum(round(total_fare::DOUBLE * 100))::BIGINT AS revenue_cents
    FROM city_pickups JOIN fares USING (ride_id)
    WHERE isfinite(total_fare)
    GROUP BY ALL
)
SELECT
    hour_of_day,
    row_number() OVER (PARTITION BY hour_of_day ORDER BY revenue_cents DESC, cell_id)::INT AS place,
    cell_id, rides, revenue_cents
FROM revenue
QUALIFY place <= 3

-- How many cell versions lag behind by more than each candidate delay.
WITH lags AS (
    SELECT max(ts_ms // 1000) OVER (ORDER BY seq) - ts_ms // 1000 AS lag_s FROM order_cells WHERE ts_ms >= 0
)
SELECT
    allowed_delay_s,
    count(lag_s) AS events,
    count(*) FILTER (WHERE lag_s > allowed_delay_s) AS behind_events,
    coalesce(max(lag_s), 0) AS max_lag_s
FROM (SELECT unnest([0, 10, 30, 60, 100, 300, 900, 3600]) AS allowed_delay_s) LEFT JOIN lags ON true
GROUP BY allowed_delay_s

-- The messages, titles and longest silence of each 5-second window.
WITH placed AS (
    SELECT title, epoch_us(received_at) AS micros, to_timestamp(floor(micros / 5e6) * 5) AS window_start FROM title_feed
),
gaps AS (
    SELECT *, micros - lag(micros) OVER (PARTITION BY window_start ORDER BY micros) AS gap FROM placed
)
SELECT window_start, count(*) AS messages, count(DISTINCT title) AS titles, max(gap) AS longest_gap_us
FROM gaps
GROUP BY window_start

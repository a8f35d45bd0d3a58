-- Every 5 seconds, the three best-selling titles of the last 300 seconds.
WITH counts AS (
    SELECT floor(epoch_us(received_at) / 5e6)::BIGINT - back AS window_no, title, count(*) AS messages
    FROM (SELECT *, unnest(range(60)) AS back FROM title_feed WHERE title IS NOT NULL)
    GROUP BY ALL
)
SELECT
    to_timestamp(window_no * 5) AS window_start,
    to_timestamp(window_no * 5 + 300) AS window_end,
    row_number() OVER (PARTITION BY window_no ORDER BY messages DESC, title)::INT AS place,
    title,
    messages
FROM counts
QUALIFY place <= 3

-- Each window of the leaderboard as one text for display.
WITH counts AS (
    SELECT floor(epoch_us(received_at) / 5e6)::BIGINT - back AS window_no, title, count(*) AS messages
    FROM (SELECT *, unnest(range(60)) AS back FROM title_feed WHERE title IS NOT NULL)
    GROUP BY ALL
),
leaders AS (
    SELECT *, row_number() OVER (PARTITION BY window_no ORDER BY messages DESC, title) AS place
    FROM counts
    QUALIFY place <= 3
)
SELECT
    to_timestamp(window_no * 5 + 300) AS window_end,
    string_agg(place || '. ' || title || ' (' || messages || ')', ' | ' ORDER BY place) AS banner
FROM leaders
GROUP BY window_no

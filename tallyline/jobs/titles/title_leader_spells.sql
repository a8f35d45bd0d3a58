-- The spells during which one title led the sliding leaderboard.
WITH counts AS (
    SELECT floor(epoch_us(received_at) / 5e6)::BIGINT - back AS window_no, title, count(*) AS messages
    FROM (SELECT *, unnest(range(60)) AS back FROM title_feed WHERE title IS NOT NULL)
    GROUP BY ALL
),
leaders AS (
    FROM counts QUALIFY row_number() OVER (PARTITION BY window_no ORDER BY messages DESC, title) = 1
),
spells AS (
    SELECT *, window_no - row_number() OVER (PARTITION BY title ORDER BY window_no) AS spell FROM leaders
)
SELECT
    to_timestamp(min(window_no) * 5 + 300) AS first_window_end,
    to_timestamp(max(window_no) * 5 + 300) AS last_window_end,
    title,
    count(*) AS window_count,
    max(messages) AS peak_messages
FROM spells
GROUP BY title, spell

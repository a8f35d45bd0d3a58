-- The five-minute periods in which a title's share of the sales jumped.
WITH counts AS (
    SELECT floor(epoch_us(received_at) / 300e6) AS period_no, title, count(*) AS messages
    FROM title_feed
    WHERE title IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT
        *,
        coalesce(max(messages) OVER period_before, 0) AS messages_before,
        sum(messages) OVER (PARTITION BY period_no)
            / sum(messages) OVER (ORDER BY period_no RANGE BETWEEN 1 PRECEDING AND CURRENT ROW) AS share
    FROM counts
    WINDOW period_before AS (PARTITION BY title ORDER BY period_no RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)
)
SELECT
    to_timestamp(period_no * 300) AS period_start, title, messages, messages_before,
    (messages * (1 - share) - messages_before * share)
        / sqrt((messages + messages_before) * share * (1 - share)) AS score
FROM compared
WHERE share < 1 AND score > 4

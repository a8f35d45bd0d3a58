-- The silences of more than a minute in the topic.
WITH neighbours AS (
    SELECT lag(received_at) OVER (ORDER BY received_at) AS silent_since, received_at AS resumed_at FROM title_feed
)
SELECT *, (epoch_us(resumed_at) - epoch_us(silent_since)) / 1e6 AS silent_seconds
FROM neighbours
WHERE silent_seconds > 60

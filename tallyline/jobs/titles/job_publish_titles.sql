-- The messages and bytes per published title.
SELECT title, count(*) AS messages, sum(strlen(title))::BIGINT AS value_bytes
FROM title_feed
WHERE title IS NOT NULL
GROUP BY title

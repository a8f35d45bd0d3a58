-- What each partition of the topic delivered.
SELECT
    partition_no,
    count(*) AS messages,
    count(*) - count(title) AS null_titles,
    min(offset_no) AS first_offset,
    max(offset_no) AS last_offset,
    coalesce(sum(strlen(title)), 0)::BIGINT AS title_bytes
FROM title_feed
GROUP BY partition_no

-- The count and last line of each longer word seen more than 5 times.
WITH words AS (
    SELECT seq, unnest(string_split(line, ' ')) AS word FROM text_lines
)
SELECT word, count(*) AS frequency, max(seq) AS last_seq
FROM words
WHERE length(word) > 2
GROUP BY word
HAVING frequency > 5

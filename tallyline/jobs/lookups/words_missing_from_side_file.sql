-- The longer words seen more than 5 times that no side line contains.
WITH words AS (
    SELECT seq, unnest(string_split(line, ' ')) AS word FROM text_lines
),
frequent AS (
    SELECT word, count(*) AS frequency FROM words WHERE length(word) > 2 GROUP BY word HAVING frequency > 5
)
SELECT word, frequency FROM frequent WHERE NOT EXISTS (FROM side_lines WHERE contains(line, word))

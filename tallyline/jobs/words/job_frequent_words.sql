-- Every running count above 5 that a longer word reaches.
WITH words AS (
    SELECT seq, unnest(string_split(line, ' ')) AS word FROM text_lines
)
SELECT word, row_number() OVER (PARTITION BY word ORDER BY seq) AS running_count
FROM words
WHERE length(word) > 2
QUALIFY running_count > 5

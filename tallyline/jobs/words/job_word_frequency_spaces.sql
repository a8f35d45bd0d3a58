-- The frequency of each space-separated word.
WITH words AS (
    SELECT unnest(string_split(rtrim(line, ' '), ' ')) AS word
    FROM text_lines
    WHERE NOT regexp_full_match(line, ' +')
)
SELECT word, count(*) AS frequency FROM words GROUP BY word

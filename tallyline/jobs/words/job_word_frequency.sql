-- The frequency of each word between runs of non-word characters.
WITH spaced AS (
    SELECT regexp_replace(line, '[^A-Za-z0-9_]+', ' ', 'g') AS line FROM text_lines
),
words AS (
    SELECT unnest(string_split(rtrim(line, ' '), ' ')) AS word
    FROM spaced
    WHERE line <> ' '
)
SELECT word, count(*) AS frequency FROM words GROUP BY word

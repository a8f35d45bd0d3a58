-- The twenty most frequent longer words of each language.
WITH words AS (
    SELECT lang, unnest(regexp_extract_all(text, '[^ \n\r]{3,}')) AS word FROM documents
),
counts AS (
    SELECT lang, word, count(*) AS frequency FROM words GROUP BY lang, word
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY frequency DESC, word)::INT AS place, word, frequency
FROM counts
QUALIFY place <= 20

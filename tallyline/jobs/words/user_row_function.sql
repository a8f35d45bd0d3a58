-- Each line's longer words with their number and size.
WITH pieces AS (
    SELECT seq, regexp_extract_all(line, '[^ ]+') AS words FROM text_lines
),
numbered AS (
    SELECT seq, (generate_subscripts(words, 1) - 1)::INT AS word_no, unnest(words) AS word FROM pieces
)
SELECT seq, word_no, word, strlen(word)::INT AS n_bytes FROM numbered WHERE length(word) > 2

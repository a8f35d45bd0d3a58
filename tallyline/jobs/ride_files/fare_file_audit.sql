-- The number of lines and the first line per fare file and verdict.
WITH fare_tokens AS (
    SELECT
        *,
        string_split(rtrim(line, ','), ',') AS t,
        [if(regexp_full_match(x, '[+-]?\d+'), x, NULL) FOR x IN t] AS integers,
        [if(regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'), x, NULL) FOR x IN t] AS numbers,
        [if(abs(try_cast(x AS DOUBLE)) BETWEEN 3.4028235e38 AND 1.7976931348623157e308,
            if(ltrim(x) LIKE '-%', '-', '') || '3.4028234e38', x) FOR x IN numbers] AS decimals,
        [if(regexp_full_match(x, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d'), x, NULL) FOR x IN t] AS times
    FROM fare_lines
),
judged AS (
    SELECT
        seq,
        file_name,
        [try_cast(x AS BIGINT) FOR x IN integers] AS ids,
        [try_cast(if(t[n] = '', '0', decimals[n]) AS FLOAT) FOR n IN [6, 7, 8]] AS amounts,
        CASE
            WHEN len(t) IS DISTINCT FROM 8 THEN 'field_count'
            WHEN ids[1] IS NULL THEN 'ride_id'
            WHEN ids[2] IS NULL OR ids[3] IS NULL THEN 'taxi_or_driver'
            WHEN try_cast(times[4] AS TIMESTAMP) IS NULL THEN 'time'
            WHEN len([x FOR x IN amounts IF isfinite(x)]) < 3 THEN 'amount'
            ELSE 'valid'
        END AS verdict
    FROM fare_tokens
)
SELECT file_name, verdict, count(*) AS line_count, min(seq) AS first_seq FROM judged GROUP BY ALL

-- The valid fare lines as typed fares.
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
fares AS (
    SELECT
        seq,
        try_cast(integers[1] AS BIGINT) AS ride_id,
        try_cast(integers[2] AS BIGINT) AS taxi_id,
        try_cast(integers[3] AS BIGINT) AS driver_id,
        try_cast(times[4] || '+00' AS TIMESTAMPTZ) AS start_time,
        t[5] AS payment_type,
        try_cast(if(t[6] = '', '0', decimals[6]) AS FLOAT) AS tip,
        try_cast(if(t[7] = '', '0', decimals[7]) AS FLOAT) AS tolls,
        try_cast(decimals[8] AS FLOAT) AS total_fare
    FROM fare_tokens
    WHERE len(t) = 8
        AND ride_id IS NOT NULL AND taxi_id IS NOT NULL AND driver_id IS NOT NULL AND start_time IS NOT NULL
        AND isfinite(tip) AND isfinite(tolls) AND isfinite(total_fare)
)
SELECT * FROM fares

-- The valid ride lines as typed events.
WITH ride_tokens AS (
    SELECT
        *,
        string_split(rtrim(line, ','), ',') AS t,
        [if(regexp_full_match(x, '[+-]?\d+'), x, NULL) FOR x IN t] AS integers,
        [if(regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'), x, NULL) FOR x IN t] AS numbers,
        [if(abs(try_cast(x AS DOUBLE)) BETWEEN 3.4028235e38 AND 1.7976931348623157e308,
            if(ltrim(x) LIKE '-%', '-', '') || '3.4028234e38', x) FOR x IN numbers] AS decimals,
        [if(regexp_full_match(x, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d'), x, NULL) FOR x IN t] AS times
    FROM ride_lines
),
rides AS (
    SELECT
        seq,
        file_name,
        try_cast(integers[1] AS BIGINT) AS ride_id,
        t[2] = 'START' AS is_start,
        try_cast(times[3] || '+00' AS TIMESTAMPTZ) AS first_time,
        try_cast(times[4] || '+00' AS TIMESTAMPTZ) AS second_time,
        [try_cast(if(t[n] = '', '0', decimals[n]) AS FLOAT) FOR n IN [5, 6, 7, 8]] AS coordinates,
        try_cast(integers[9] AS SMALLINT) AS passenger_cnt,
        try_cast(integers[10] AS BIGINT) AS taxi_id,
        try_cast(integers[11] AS BIGINT) AS driver_id,
        CASE
            WHEN len(t) IS DISTINCT FROM 11 THEN 'field_count'
            WHEN ride_id IS NULL THEN 'ride_id'
            WHEN t[2] NOT IN ('START', 'END') THEN 'kind'
            WHEN first_time IS NULL OR second_time IS NULL THEN 'time'
            WHEN len([x FOR x IN coordinates IF isfinite(x)]) < 4 THEN 'coordinate'
            WHEN passenger_cnt IS NULL THEN 'passengers'
            WHEN taxi_id IS NULL OR driver_id IS NULL THEN 'taxi_or_driver'
            ELSE 'valid'
        END AS verdict
    FROM ride_tokens
)
SELECT
    seq, ride_id, is_start,
    if(is_start, first_time, second_time) AS start_time,
    if(is_start, second_time, first_time) AS end_time,
    coordinates[1] AS start_lon, coordinates[2] AS start_lat, coordinates[3] AS end_lon, coordinates[4] AS end_lat,
    passenger_cnt, taxi_id, driver_id,
    first_time AS event_time
FROM rides
WHERE verdict = 'valid'

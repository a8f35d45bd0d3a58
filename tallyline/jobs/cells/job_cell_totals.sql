-- Each group's total over every cell's newest version in every slice.
WITH changes AS (
    SELECT *, if(ts_ms < 1709511601000, 0, (ts_ms - 1709511601000) // 2000 + 1) AS slice_no
    FROM order_cells
    WHERE (family, qualifier) IN (('cf1', 'name'), ('cf2', 'amount'), ('cf3', 'groupId')) AND ts_ms >= 0
    QUALIFY row_number() OVER (PARTITION BY slice_no, row_key, family, qualifier ORDER BY ts_ms DESC, seq DESC) = 1
),
tokens AS (
    SELECT
        *,
        string_split(cell_value, ',') AS t,
        [if(regexp_full_match(x, '[+-]?\d+'), x, NULL) FOR x IN t] AS integers,
        [if(regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'), x, NULL) FOR x IN t] AS decimals
    FROM changes
),
typed AS (
    SELECT
        seq,
        row_key,
        ts_ms,
        t[1] AS customer_name,
        try_cast(decimals[3] AS DOUBLE) AS amount,
        try_cast(integers[4] AS INT) AS group_id
    FROM tokens
    WHERE isfinite(amount) AND group_id IS NOT NULL
)
SELECT group_id::VARCHAR AS row_key, 'cf2' AS family, 'result' AS qualifier, sum(amount) AS total
FROM typed
GROUP BY group_id

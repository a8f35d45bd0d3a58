-- Every valid version of the order cells as a typed order.
WITH tokens AS (
    SELECT
        *,
        string_split(cell_value, ',') AS t,
        [if(regexp_full_match(x, '[+-]?\d+'), x, NULL) FOR x IN t] AS integers,
        [if(regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'), x, NULL) FOR x IN t] AS decimals
    FROM order_cells
    WHERE (family, qualifier) IN (('cf1', 'name'), ('cf2', 'amount'), ('cf3', 'groupId'))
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
SELECT * FROM typed

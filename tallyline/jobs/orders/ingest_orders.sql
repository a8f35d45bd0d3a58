-- The valid order lines as typed orders.
WITH tokens AS (
    SELECT
        *,
        string_split(line, ' ') AS t,
        [if(regexp_full_match(x, '[+-]?\d+'), x, NULL) FOR x IN t] AS integers,
        [if(regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'), x, NULL) FOR x IN t] AS decimals
    FROM order_lines
),
typed AS (
    SELECT
        seq,
        file_name,
        try_cast(integers[1] AS INT) AS order_id,
        t[2] AS customer_name,
        t[3] AS book,
        try_cast(decimals[4] AS DOUBLE) AS price
    FROM tokens
    WHERE order_id IS NOT NULL AND isfinite(price)
)
SELECT seq, order_id, customer_name, book, price FROM typed

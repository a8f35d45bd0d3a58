-- The current version of every cell, with the number of versions that it replaces.
SELECT
    row_key, family, qualifier, seq, ts_ms, cell_value,
    count(*) OVER (PARTITION BY row_key, family, qualifier) - 1 AS versions_dropped
FROM order_cells
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts_ms DESC, seq DESC) = 1

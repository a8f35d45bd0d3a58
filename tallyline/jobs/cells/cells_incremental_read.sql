-- Each order cell's newest version in the backfill and in each later slice.
WITH changes AS (
    SELECT *, if(ts_ms < 1709511601000, 0, (ts_ms - 1709511601000) // 2000 + 1) AS slice_no
    FROM order_cells
    WHERE (family, qualifier) IN (('cf1', 'name'), ('cf2', 'amount'), ('cf3', 'groupId')) AND ts_ms >= 0
    QUALIFY row_number() OVER (PARTITION BY slice_no, row_key, family, qualifier ORDER BY ts_ms DESC, seq DESC) = 1
)
SELECT slice_no, row_key, family, qualifier, ts_ms, cell_value FROM changes

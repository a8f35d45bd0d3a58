-- The newest version of each order cell within ten minutes.
SELECT row_key, family, qualifier, ts_ms, cell_value
FROM order_cells
WHERE (family, qualifier) IN (('cf1', 'name'), ('cf2', 'amount'), ('cf3', 'groupId'))
    AND ts_ms >= 1709511000000 AND ts_ms < 1709511600000
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts_ms DESC, seq DESC) = 1

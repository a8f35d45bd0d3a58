-- The order cells as ordinary rows, as they stood at one moment.
WITH newest AS (
    FROM order_cells
    WHERE (family, qualifier) IN (('cf1', 'name'), ('cf2', 'amount'), ('cf3', 'groupId')) AND ts_ms < 1709513100000
    QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts_ms DESC, seq DESC) = 1
)
SELECT
    row_key,
    max(cell_value) FILTER (WHERE family = 'cf1') AS name_cell,
    max(cell_value) FILTER (WHERE family = 'cf2') AS amount_cell,
    max(cell_value) FILTER (WHERE family = 'cf3') AS group_cell,
    count(*)::INT AS cells,
    max(ts_ms) AS last_ts_ms
FROM newest
GROUP BY row_key

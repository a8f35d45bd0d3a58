-- Each order cell as a mirror holds it that reads every slice once, and whether missed writes left it stale.
WITH arrived AS (
    SELECT *, max(ts_ms) OVER (ORDER BY seq) AS arrived_ms FROM order_cells
),
writes AS (
    SELECT
        *,
        1709511603000 + greatest(ts_ms::HUGEINT - 1709511601000, 0) // 2000 * 2000 AS read_at_ms,
        {'ts_ms': ts_ms, 'seq': seq, 'cell_value': cell_value, 'read_at_ms': read_at_ms} AS version
    FROM arrived
    WHERE ts_ms >= 0 AND (family, qualifier) IN (('cf1', 'name'), ('cf2', 'amount'), ('cf3', 'groupId'))
),
cells AS (
    SELECT
        row_key, family, qualifier,
        max(version) AS newest,
        max(version) FILTER (arrived_ms < read_at_ms) AS held,
        count(*) FILTER (arrived_ms >= read_at_ms) AS missed_writes
    FROM writes
    GROUP BY ALL
)
SELECT
    row_key, family, qualifier, held.ts_ms AS ts_ms, held.cell_value AS cell_value,
    try_cast(held.read_at_ms AS BIGINT) AS read_at_ms, missed_writes,
    newest.ts_ms IS DISTINCT FROM held.ts_ms OR newest.cell_value IS DISTINCT FROM held.cell_value AS stale
FROM cells

-- Per-day counts of deleting the day before the snapshot cut-off.
WITH ledger AS (
    SELECT DISTINCT * FROM ledger_transactions
    WHERE amount > 0 AND status IN ('pending', 'settled', 'failed', 'reversed')
      AND type IN ('pix', 'card', 'ted', 'boleto') AND created_at IS NOT NULL
),
d AS (SELECT created_at::TIMESTAMP::DATE AS day, count(*) AS n,
             count(*) FILTER (WHERE created_at::TIMESTAMP >= TIMESTAMP '2026-06-20 00:00:00'
                              AND created_at::TIMESTAMP < TIMESTAMP '2026-06-21 00:00:00') AS del
      FROM ledger GROUP BY 1)
SELECT day, n::BIGINT AS rows_before, del::BIGINT AS rows_deleted, (n - del)::BIGINT AS rows_after
FROM d WHERE del > 0 ORDER BY day

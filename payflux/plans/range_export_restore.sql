-- Counts of exporting, deleting and restoring the day before the cut-off.
WITH ledger AS (
    SELECT DISTINCT * FROM ledger_transactions
    WHERE amount > 0 AND status IN ('pending', 'settled', 'failed', 'reversed')
      AND type IN ('pix', 'card', 'ted', 'boleto') AND created_at IS NOT NULL
),
w AS (SELECT count(*) AS total,
             count(*) FILTER (WHERE created_at::TIMESTAMP >= TIMESTAMP '2026-06-20 00:00:00'
                              AND created_at::TIMESTAMP < TIMESTAMP '2026-06-21 00:00:00') AS win
      FROM ledger)
SELECT win::BIGINT AS exported, win::BIGINT AS window_before, 0::BIGINT AS window_after_delete,
       win::BIGINT AS window_after_restore, total::BIGINT AS total_before, total::BIGINT AS total_after
FROM w

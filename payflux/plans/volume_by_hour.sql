-- Ledger rows per hour of day.
WITH ledger AS (
    SELECT DISTINCT * FROM ledger_transactions
    WHERE amount > 0 AND status IN ('pending', 'settled', 'failed', 'reversed')
      AND type IN ('pix', 'card', 'ted', 'boleto') AND created_at IS NOT NULL
)
SELECT hour(created_at::TIMESTAMP)::INTEGER AS hour, count(*)::BIGINT AS n
FROM ledger GROUP BY 1 ORDER BY 1

-- Monthly count and volume for the snapshot month and the six before it.
WITH ledger AS (
    SELECT DISTINCT * FROM ledger_transactions
    WHERE amount > 0 AND status IN ('pending', 'settled', 'failed', 'reversed')
      AND type IN ('pix', 'card', 'ted', 'boleto') AND created_at IS NOT NULL
)
SELECT date_trunc('month', created_at::TIMESTAMP) AS month, type, status,
       count(*)::BIGINT AS tx_count, sum(amount)::DECIMAL(28,2) AS total_amount
FROM ledger WHERE created_at::TIMESTAMP >= TIMESTAMP '2025-12-01 00:00:00'
GROUP BY ALL ORDER BY 1, 2, 3

-- Hourly rollup buckets inside the trailing refresh window (3 days to 1 hour back).
WITH ledger AS (
    SELECT DISTINCT * FROM ledger_transactions
    WHERE amount > 0 AND status IN ('pending', 'settled', 'failed', 'reversed')
      AND type IN ('pix', 'card', 'ted', 'boleto') AND created_at IS NOT NULL
)
SELECT date_trunc('hour', created_at::TIMESTAMP) AS bucket, type, status,
       count(*)::BIGINT AS tx_count, sum(amount)::DECIMAL(28,2) AS total_amount
FROM ledger
WHERE created_at::TIMESTAMP >= TIMESTAMP '2026-06-18 00:00:00'
  AND created_at::TIMESTAMP < TIMESTAMP '2026-06-20 23:00:00'
GROUP BY ALL ORDER BY 1, 2, 3

-- Ledger rows per day of week (0 = Sunday).
WITH ledger AS (
    SELECT DISTINCT * FROM ledger_transactions
    WHERE amount > 0 AND status IN ('pending', 'settled', 'failed', 'reversed')
      AND type IN ('pix', 'card', 'ted', 'boleto') AND created_at IS NOT NULL
)
SELECT dayofweek(created_at::TIMESTAMP)::INTEGER AS dow,
       strftime(created_at::TIMESTAMP, '%a') AS weekday, count(*)::BIGINT AS n
FROM ledger GROUP BY ALL ORDER BY 1

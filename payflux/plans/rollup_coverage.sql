-- First and last bucket of each rollup built from the ledger.
WITH ledger AS (
    SELECT DISTINCT * FROM ledger_transactions
    WHERE amount > 0 AND status IN ('pending', 'settled', 'failed', 'reversed')
      AND type IN ('pix', 'card', 'ted', 'boleto') AND created_at IS NOT NULL
)
SELECT 'volume_hourly' AS rollup, min(date_trunc('hour', created_at::TIMESTAMP)) AS min_bucket,
       max(date_trunc('hour', created_at::TIMESTAMP)) AS max_bucket FROM ledger
UNION ALL
SELECT 'settlement_daily', min(date_trunc('day', created_at::TIMESTAMP)),
       max(date_trunc('day', created_at::TIMESTAMP)) FROM ledger

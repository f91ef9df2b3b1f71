-- Rows with a settlement time and their mean latency, per rail.
WITH ledger AS (
    SELECT DISTINCT * FROM ledger_transactions
    WHERE amount > 0 AND status IN ('pending', 'settled', 'failed', 'reversed')
      AND type IN ('pix', 'card', 'ted', 'boleto') AND created_at IS NOT NULL
)
SELECT type, count(settled_at)::BIGINT AS settled,
       round(avg((epoch_us(settled_at) - epoch_us(created_at))) / 1e6, 1)::DECIMAL(20,1) AS avg_latency_s
FROM ledger GROUP BY 1 ORDER BY avg_latency_s ASC NULLS LAST, type

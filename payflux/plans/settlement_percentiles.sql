-- Exact p95/p99 settlement latency per source institution, last 90 days.
WITH ledger AS (
    SELECT DISTINCT * FROM ledger_transactions
    WHERE amount > 0 AND status IN ('pending', 'settled', 'failed', 'reversed')
      AND type IN ('pix', 'card', 'ted', 'boleto') AND created_at IS NOT NULL
)
SELECT source_institution, count(*)::BIGINT AS settled,
       round(quantile_cont((epoch_us(settled_at) - epoch_us(created_at)) / 1e6, 0.95) FILTER (WHERE settled_at IS NOT NULL), 1)
           ::DECIMAL(20,1) AS p95_latency_s,
       round(quantile_cont((epoch_us(settled_at) - epoch_us(created_at)) / 1e6, 0.99) FILTER (WHERE settled_at IS NOT NULL), 1)
           ::DECIMAL(20,1) AS p99_latency_s
FROM ledger
WHERE created_at::TIMESTAMP >= TIMESTAMP '2026-03-23 00:00:00' AND status = 'settled'
GROUP BY 1 ORDER BY p99_latency_s DESC NULLS LAST, source_institution

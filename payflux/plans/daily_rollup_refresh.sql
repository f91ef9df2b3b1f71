-- Daily settlement rollup days inside the trailing refresh window (7 to 1 days back).
WITH ledger AS (
    SELECT DISTINCT * FROM ledger_transactions
    WHERE amount > 0 AND status IN ('pending', 'settled', 'failed', 'reversed')
      AND type IN ('pix', 'card', 'ted', 'boleto') AND created_at IS NOT NULL
)
SELECT date_trunc('day', created_at::TIMESTAMP) AS bucket, source_institution,
       count(*)::BIGINT AS tx_count,
       count(*) FILTER (WHERE status = 'settled')::BIGINT AS settled_count,
       count(*) FILTER (WHERE status = 'failed')::BIGINT AS failed_count,
       sum(amount)::DECIMAL(28,2) AS total_amount,
       (sum((epoch_us(settled_at) - epoch_us(created_at))) FILTER (WHERE status = 'settled' AND settled_at IS NOT NULL)
        ::DECIMAL(38,0) * 0.000001)::DECIMAL(28,6) AS sum_latency_s,
       (max((epoch_us(settled_at) - epoch_us(created_at))) FILTER (WHERE status = 'settled' AND settled_at IS NOT NULL)
        ::DECIMAL(38,0) * 0.000001)::DECIMAL(28,6) AS max_latency_s
FROM ledger
WHERE created_at::TIMESTAMP >= TIMESTAMP '2026-06-14 00:00:00'
  AND created_at::TIMESTAMP < TIMESTAMP '2026-06-20 00:00:00'
GROUP BY ALL ORDER BY 1, 2

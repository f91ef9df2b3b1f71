-- The last 48 hourly buckets with empty hours as zero.
WITH ledger AS (
    SELECT DISTINCT * FROM ledger_transactions
    WHERE amount > 0 AND status IN ('pending', 'settled', 'failed', 'reversed')
      AND type IN ('pix', 'card', 'ted', 'boleto') AND created_at IS NOT NULL
),
grid AS (
    SELECT unnest(generate_series(TIMESTAMP '2026-06-19 00:00:00', TIMESTAMP '2026-06-20 23:00:00',
                                  INTERVAL 1 HOUR)) AS bucket
),
obs AS (
    SELECT date_trunc('hour', created_at::TIMESTAMP) AS bucket, count(*) AS n, sum(amount) AS amt
    FROM ledger
    WHERE created_at::TIMESTAMP >= TIMESTAMP '2026-06-19 00:00:00'
      AND created_at::TIMESTAMP < TIMESTAMP '2026-06-21 00:00:00'
    GROUP BY 1
),
s AS (SELECT grid.bucket, obs.n, obs.amt FROM grid LEFT JOIN obs USING (bucket))
SELECT bucket, coalesce(n, 0)::BIGINT AS tx_count, coalesce(amt, 0)::DECIMAL(28,2) AS total_amount
FROM s ORDER BY bucket

-- The last 48 hourly counts, interpolating empty hours linearly.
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
s AS (SELECT grid.bucket, obs.n, obs.amt FROM grid LEFT JOIN obs USING (bucket)),
w AS (
    SELECT bucket, n,
           last_value(n IGNORE NULLS) OVER (ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c0,
           last_value(CASE WHEN n IS NOT NULL THEN epoch(bucket) END IGNORE NULLS)
               OVER (ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS t0,
           first_value(n IGNORE NULLS) OVER (ORDER BY bucket ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS c1,
           first_value(CASE WHEN n IS NOT NULL THEN epoch(bucket) END IGNORE NULLS)
               OVER (ORDER BY bucket ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS t1
    FROM s
)
SELECT bucket,
       CASE WHEN n IS NOT NULL THEN n::DOUBLE
            ELSE c0 + (c1 - c0) * (epoch(bucket) - t0) / (t1 - t0) END AS tx_count_interp
FROM w ORDER BY bucket

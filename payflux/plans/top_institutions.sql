-- Top 20 source institutions by 90-day volume with pooled latency.
WITH ledger AS (
    SELECT DISTINCT * FROM ledger_transactions
    WHERE amount > 0 AND status IN ('pending', 'settled', 'failed', 'reversed')
      AND type IN ('pix', 'card', 'ted', 'boleto') AND created_at IS NOT NULL
),
d AS (
    SELECT date_trunc('day', created_at::TIMESTAMP) AS bucket, source_institution,
           count(*) AS tx, count(*) FILTER (WHERE status = 'settled') AS st,
           count(*) FILTER (WHERE status = 'failed') AS fl, sum(amount) AS amt,
           sum((epoch_us(settled_at) - epoch_us(created_at))) FILTER (WHERE status = 'settled' AND settled_at IS NOT NULL) AS lat_us
    FROM ledger GROUP BY ALL
)
SELECT d.source_institution, c.short_name, sum(amt)::DECIMAL(28,2) AS volume,
       round(sum(lat_us)::DOUBLE / 1e6 / nullif(sum(st), 0), 1)::DECIMAL(20,1) AS avg_latency_s,
       round(100.0 * sum(fl) / sum(tx), 2)::DECIMAL(7,2) AS failure_rate_pct
FROM d LEFT JOIN institution_configs c ON c.institution_code = d.source_institution
WHERE bucket >= TIMESTAMP '2026-03-23 00:00:00'
GROUP BY d.source_institution, c.short_name
ORDER BY volume DESC, d.source_institution LIMIT 20

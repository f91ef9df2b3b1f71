-- Rows following one with the same amount and institutions within 5 minutes.
WITH ledger AS (
    SELECT DISTINCT * FROM ledger_transactions
    WHERE amount > 0 AND status IN ('pending', 'settled', 'failed', 'reversed')
      AND type IN ('pix', 'card', 'ted', 'boleto') AND created_at IS NOT NULL
),
r AS (
    SELECT amount, source_institution, destination_institution,
           created_at::TIMESTAMP AS created_at,
           lag(created_at::TIMESTAMP) OVER (
               PARTITION BY amount, source_institution, destination_institution
               ORDER BY created_at, id) AS prev_created_at
    FROM ledger WHERE created_at::TIMESTAMP >= TIMESTAMP '2026-06-14 00:00:00'
)
SELECT amount, source_institution, destination_institution, prev_created_at, created_at,
       ((epoch_us(created_at) - epoch_us(prev_created_at))::DECIMAL(38,0) * 0.000001)
           ::DECIMAL(20,6) AS gap_s
FROM r WHERE prev_created_at IS NOT NULL AND created_at - prev_created_at <= INTERVAL 5 MINUTE
ORDER BY amount, source_institution, destination_institution, created_at LIMIT 100

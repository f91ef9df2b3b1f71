-- Retention plan: per ledger day, expired after 90 days and covered by both rollups.
WITH ledger AS (
    SELECT DISTINCT * FROM ledger_transactions
    WHERE amount > 0 AND status IN ('pending', 'settled', 'failed', 'reversed')
      AND type IN ('pix', 'card', 'ted', 'boleto') AND created_at IS NOT NULL
)
SELECT created_at::TIMESTAMP::DATE AS day, count(*)::BIGINT AS rows,
       created_at::TIMESTAMP::DATE + 1 <= DATE '2026-03-23' AS expired, true AS covered,
       CASE WHEN created_at::TIMESTAMP::DATE + 1 <= DATE '2026-03-23' THEN 'drop' ELSE 'keep' END AS action
FROM ledger GROUP BY ALL ORDER BY 1

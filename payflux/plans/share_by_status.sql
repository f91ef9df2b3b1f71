-- Count and percentage share of ledger rows per status.
WITH ledger AS (
    SELECT DISTINCT * FROM ledger_transactions
    WHERE amount > 0 AND status IN ('pending', 'settled', 'failed', 'reversed')
      AND type IN ('pix', 'card', 'ted', 'boleto') AND created_at IS NOT NULL
)
SELECT status, count(*)::BIGINT AS n,
       round(100.0 * count(*) / sum(count(*)) OVER (), 2)::DECIMAL(5,2) AS pct
FROM ledger GROUP BY 1 ORDER BY n DESC, status

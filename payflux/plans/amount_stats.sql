-- Count, min, exact median, mean, exact p95 and max of ledger amounts.
WITH ledger AS (
    SELECT DISTINCT * FROM ledger_transactions
    WHERE amount > 0 AND status IN ('pending', 'settled', 'failed', 'reversed')
      AND type IN ('pix', 'card', 'ted', 'boleto') AND created_at IS NOT NULL
)
SELECT count(*)::BIGINT AS n, min(amount) AS min_amount,
       round(quantile_cont(amount::DOUBLE, 0.5), 2)::DECIMAL(18,2) AS median,
       round(sum(amount) / count(*), 2)::DECIMAL(22,2) AS avg_amount,
       round(quantile_cont(amount::DOUBLE, 0.95), 2)::DECIMAL(18,2) AS p95,
       max(amount) AS max_amount
FROM ledger

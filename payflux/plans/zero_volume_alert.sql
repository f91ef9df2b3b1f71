-- Stretches of more than ten minutes without any ledger transaction.
WITH ledger AS (
    SELECT DISTINCT * FROM ledger_transactions
    WHERE amount > 0 AND status IN ('pending', 'settled', 'failed', 'reversed')
      AND type IN ('pix', 'card', 'ted', 'boleto') AND created_at IS NOT NULL
),
m AS (SELECT DISTINCT date_trunc('minute', created_at::TIMESTAMP) AS m FROM ledger),
g AS (SELECT lag(m) OVER (ORDER BY m) + INTERVAL 1 MINUTE AS start, m AS "end" FROM m)
SELECT start, "end", (datediff('minute', start, "end"))::BIGINT AS empty_minutes
FROM g WHERE start IS NOT NULL AND datediff('minute', start, "end") > 10 ORDER BY start

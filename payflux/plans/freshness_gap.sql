-- Newest created_at in the ledger and in the copy, and their gap in seconds.
WITH ledger AS (
    SELECT DISTINCT * FROM ledger_transactions
    WHERE amount > 0 AND status IN ('pending', 'settled', 'failed', 'reversed')
      AND type IN ('pix', 'card', 'ted', 'boleto') AND created_at IS NOT NULL
),
s AS (SELECT max(created_at) AS source_max FROM ledger),
t AS (SELECT max(created_at) AS target_max FROM transaction_versions)
SELECT source_max::TIMESTAMP AS source_max, target_max::TIMESTAMP AS target_max,
       (epoch(date_trunc('second', source_max)) - epoch(date_trunc('second', target_max)))::BIGINT AS gap_s,
       epoch(date_trunc('second', source_max)) = epoch(date_trunc('second', target_max)) AS converged
FROM s, t

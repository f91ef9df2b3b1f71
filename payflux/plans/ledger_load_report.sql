-- Row counts of a ledger load: repeats are whole rows read more than once.
WITH rows AS (SELECT DISTINCT * FROM ledger_transactions),
checked AS (
    SELECT coalesce(amount > 0 AND status IN ('pending', 'settled', 'failed', 'reversed')
                    AND type IN ('pix', 'card', 'ted', 'boleto') AND created_at IS NOT NULL, FALSE) AS ok
    FROM rows)
SELECT (SELECT count(*) FROM ledger_transactions) AS rows_read,
       (SELECT count(*) FROM ledger_transactions) - count(*) AS repeats,
       count(*) FILTER (ok) AS loaded, count(*) FILTER (NOT ok) AS quarantined
FROM checked

-- Hours whose count or sum by rail and status differs between ledger and copy.
WITH ledger AS (
    SELECT DISTINCT * FROM ledger_transactions
    WHERE amount > 0 AND status IN ('pending', 'settled', 'failed', 'reversed')
      AND type IN ('pix', 'card', 'ted', 'boleto') AND created_at IS NOT NULL
), cur AS (
    SELECT * FROM transaction_versions
    QUALIFY row_number() OVER (PARTITION BY source_institution, type, created_at, id
                               ORDER BY version DESC, ingest_seq DESC) = 1
),
l AS (SELECT date_trunc('hour', created_at::TIMESTAMP) AS bucket, type, status, count(*) AS n, sum(amount) AS amt
      FROM ledger GROUP BY ALL),
c AS (SELECT date_trunc('hour', created_at::TIMESTAMP) AS bucket, type, status, count(*) AS n, sum(amount) AS amt
      FROM cur GROUP BY ALL)
SELECT bucket, type, status, coalesce(l.n, 0)::BIGINT AS ledger_count, coalesce(c.n, 0)::BIGINT AS copy_count,
       coalesce(l.amt, 0)::DECIMAL(28,2) AS ledger_amount, coalesce(c.amt, 0)::DECIMAL(28,2) AS copy_amount
FROM l FULL OUTER JOIN c USING (bucket, type, status)
WHERE coalesce(l.n, 0) <> coalesce(c.n, 0) OR coalesce(l.amt, 0) <> coalesce(c.amt, 0)
ORDER BY 1, 2, 3

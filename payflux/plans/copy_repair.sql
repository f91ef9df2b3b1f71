-- Days with the keys that the copy lacks, holds differently or holds alone.
WITH tx AS (
    SELECT DISTINCT * EXCLUDE (metadata, currency), coalesce(currency, 'BRL') AS currency
    FROM ledger_transactions
    WHERE amount > 0 AND status IN ('pending', 'settled', 'failed', 'reversed')
      AND type IN ('pix', 'card', 'ted', 'boleto') AND created_at IS NOT NULL
), copy AS (
    SELECT * FROM transaction_versions
    QUALIFY row_number() OVER (PARTITION BY source_institution, type, created_at, id
                               ORDER BY version DESC, ingest_seq DESC) = 1
)
SELECT CAST(created_at AS DATE) AS day,
       count(tx.external_id) AS ledger_rows, count(*) FILTER (copy.external_id IS NULL) AS missing,
       count(*) FILTER (tx.external_id IS NOT NULL AND copy.external_id IS NOT NULL AND
           (tx.external_id, tx.amount, tx.currency, tx.status, tx.destination_institution,
            tx.source_account_id, tx.destination_account_id, tx.settled_at)
           IS DISTINCT FROM
           (copy.external_id, copy.amount, copy.currency, copy.status, copy.destination_institution,
            copy.source_account_id, copy.destination_account_id, copy.settled_at)) AS changed,
       count(*) FILTER (tx.external_id IS NULL) AS extra
FROM tx FULL JOIN copy USING (source_institution, type, created_at, id)
GROUP BY day

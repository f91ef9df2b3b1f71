-- Payments that only the ledger or only the copy has, or that differ, with the differing columns.
WITH ledger AS (
    SELECT DISTINCT * EXCLUDE (metadata, currency), coalesce(currency, 'BRL') AS currency
    FROM ledger_transactions
    WHERE amount > 0 AND status IN ('pending', 'settled', 'failed', 'reversed')
      AND type IN ('pix', 'card', 'ted', 'boleto') AND created_at IS NOT NULL
), copy AS (
    SELECT * FROM transaction_versions
    QUALIFY row_number() OVER (PARTITION BY source_institution, type, created_at, id
                               ORDER BY version DESC, ingest_seq DESC) = 1
), compared AS (
    SELECT source_institution, type, created_at, id,
           CASE WHEN c.status IS NULL THEN 'missing' WHEN l.status IS NULL THEN 'extra' ELSE 'changed' END AS kind,
           list_filter([
               CASE WHEN l.amount IS DISTINCT FROM c.amount THEN 'amount' END,
               CASE WHEN l.currency IS DISTINCT FROM c.currency THEN 'currency' END,
               CASE WHEN l.destination_account_id IS DISTINCT FROM c.destination_account_id THEN 'destination_account_id' END,
               CASE WHEN l.destination_institution IS DISTINCT FROM c.destination_institution THEN 'destination_institution' END,
               CASE WHEN l.external_id IS DISTINCT FROM c.external_id THEN 'external_id' END,
               CASE WHEN l.settled_at IS DISTINCT FROM c.settled_at THEN 'settled_at' END,
               CASE WHEN l.source_account_id IS DISTINCT FROM c.source_account_id THEN 'source_account_id' END,
               CASE WHEN l.status IS DISTINCT FROM c.status THEN 'status' END], lambda x: x IS NOT NULL) AS names
    FROM ledger l FULL JOIN copy c USING (source_institution, type, created_at, id)
)
SELECT source_institution, type, created_at, id, kind,
       CASE WHEN kind = 'changed' THEN names ELSE [] END AS differing
FROM compared WHERE kind <> 'changed' OR len(names) > 0

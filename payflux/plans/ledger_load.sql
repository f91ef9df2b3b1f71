-- The validated ledger with defaults applied and its UTC day.
WITH ledger AS (
    SELECT DISTINCT * FROM ledger_transactions
    WHERE amount > 0 AND status IN ('pending', 'settled', 'failed', 'reversed')
      AND type IN ('pix', 'card', 'ted', 'boleto') AND created_at IS NOT NULL
)
SELECT id, external_id, amount, coalesce(currency, 'BRL') AS currency, status, type,
       source_institution, destination_institution, source_account_id, destination_account_id,
       created_at::TIMESTAMP AS created_at, settled_at::TIMESTAMP AS settled_at,
       coalesce(metadata, '{}') AS metadata, created_at::TIMESTAMP::DATE AS day
FROM ledger ORDER BY day, source_institution, type, created_at, id

-- One row per copy key, the newest version winning.
WITH cur AS (
    SELECT * FROM transaction_versions
    QUALIFY row_number() OVER (PARTITION BY source_institution, type, created_at, id
                               ORDER BY version DESC, ingest_seq DESC) = 1
)
SELECT id, external_id, amount, currency, status, type, source_institution,
       destination_institution, source_account_id, destination_account_id,
       created_at::TIMESTAMP AS created_at, settled_at::TIMESTAMP AS settled_at,
       version::TIMESTAMP AS version, ingest_seq
FROM cur ORDER BY source_institution, type, created_at, id

-- The compacted copy: rows older than 7 days keep only their current version.
WITH v AS (SELECT DISTINCT * FROM transaction_versions),
cold AS (SELECT * FROM v WHERE created_at::TIMESTAMP < TIMESTAMP '2026-06-14 00:00:00'
         QUALIFY row_number() OVER (PARTITION BY source_institution, type, created_at, id
                                    ORDER BY version DESC, ingest_seq DESC) = 1),
hot AS (SELECT * FROM v WHERE NOT (created_at::TIMESTAMP < TIMESTAMP '2026-06-14 00:00:00'))
SELECT id, external_id, amount, currency, status, type, source_institution,
       destination_institution, source_account_id, destination_account_id,
       created_at::TIMESTAMP AS created_at, settled_at::TIMESTAMP AS settled_at,
       version::TIMESTAMP AS version, ingest_seq
FROM (SELECT * FROM cold UNION ALL SELECT * FROM hot) ORDER BY ingest_seq

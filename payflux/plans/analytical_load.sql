-- Every delivered version once, with its yyyymm month.
SELECT DISTINCT id, external_id, amount, currency, status, type, source_institution,
       destination_institution, source_account_id, destination_account_id,
       created_at::TIMESTAMP AS created_at, settled_at::TIMESTAMP AS settled_at,
       version::TIMESTAMP AS version, ingest_seq,
       CAST(strftime(created_at::TIMESTAMP, '%Y%m') AS INTEGER) AS month
FROM transaction_versions ORDER BY ingest_seq

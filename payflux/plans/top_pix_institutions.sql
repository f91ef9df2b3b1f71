-- Ten source institutions with the most current Pix transactions.
WITH cur AS (
    SELECT * FROM transaction_versions
    QUALIFY row_number() OVER (PARTITION BY source_institution, type, created_at, id
                               ORDER BY version DESC, ingest_seq DESC) = 1
),
t AS (SELECT source_institution AS code, count(*)::BIGINT AS pix_tx FROM cur WHERE type = 'pix'
      GROUP BY 1 ORDER BY pix_tx DESC, code LIMIT 10)
SELECT t.code, c.institution_name, c.settlement_window, c.type AS institution_type, t.pix_tx
FROM t LEFT JOIN institution_configs c ON c.institution_code = t.code
ORDER BY pix_tx DESC, code

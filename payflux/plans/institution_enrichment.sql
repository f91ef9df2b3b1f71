-- Every current row with institution name, window and type.
WITH cur AS (
    SELECT * FROM transaction_versions
    QUALIFY row_number() OVER (PARTITION BY source_institution, type, created_at, id
                               ORDER BY version DESC, ingest_seq DESC) = 1
)
SELECT cur.id, cur.created_at::TIMESTAMP AS created_at, cur.type, cur.source_institution,
       c.institution_name, c.settlement_window, c.type AS institution_type
FROM cur LEFT JOIN institution_configs c ON c.institution_code = cur.source_institution
ORDER BY cur.source_institution, cur.type, cur.created_at, cur.id

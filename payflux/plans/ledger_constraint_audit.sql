-- Raw ledger rows breaking each declared rule.
WITH t AS (SELECT * FROM ledger_transactions),
pk AS (SELECT coalesce(sum(n - 1), 0) AS v FROM (SELECT count(*) AS n FROM t
       WHERE id IS NOT NULL AND created_at IS NOT NULL GROUP BY id, created_at)),
uk AS (SELECT coalesce(sum(n - 1), 0) AS v FROM (SELECT count(*) AS n FROM t
       WHERE external_id IS NOT NULL AND created_at IS NOT NULL GROUP BY external_id, created_at))
SELECT rule, violations::BIGINT AS violations FROM (
    SELECT 1 AS o, 'not_null_id' AS rule, count(*) FILTER (WHERE id IS NULL) AS violations FROM t
    UNION ALL SELECT 2, 'not_null_external_id', count(*) FILTER (WHERE external_id IS NULL) FROM t
    UNION ALL SELECT 3, 'not_null_amount', count(*) FILTER (WHERE amount IS NULL) FROM t
    UNION ALL SELECT 4, 'not_null_currency', count(*) FILTER (WHERE currency IS NULL) FROM t
    UNION ALL SELECT 5, 'not_null_status', count(*) FILTER (WHERE status IS NULL) FROM t
    UNION ALL SELECT 6, 'not_null_type', count(*) FILTER (WHERE type IS NULL) FROM t
    UNION ALL SELECT 7, 'not_null_source_institution', count(*) FILTER (WHERE source_institution IS NULL) FROM t
    UNION ALL SELECT 8, 'not_null_destination_institution', count(*) FILTER (WHERE destination_institution IS NULL) FROM t
    UNION ALL SELECT 9, 'not_null_created_at', count(*) FILTER (WHERE created_at IS NULL) FROM t
    UNION ALL SELECT 10, 'not_null_metadata', count(*) FILTER (WHERE metadata IS NULL) FROM t
    UNION ALL SELECT 11, 'amount_positive', count(*) FILTER (WHERE amount <= 0) FROM t
    UNION ALL SELECT 12, 'status_domain', count(*) FILTER (WHERE status NOT IN ('pending', 'settled', 'failed', 'reversed')) FROM t
    UNION ALL SELECT 13, 'type_domain', count(*) FILTER (WHERE type NOT IN ('pix', 'ted', 'boleto', 'card')) FROM t
    UNION ALL SELECT 14, 'primary_key', v FROM pk
    UNION ALL SELECT 15, 'external_id_unique', v FROM uk
) ORDER BY o

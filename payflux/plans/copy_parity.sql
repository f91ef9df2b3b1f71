-- Counts, missing and extra keys and differing values, copy vs. ledger.
WITH ledger AS (
    SELECT DISTINCT * FROM ledger_transactions
    WHERE amount > 0 AND status IN ('pending', 'settled', 'failed', 'reversed')
      AND type IN ('pix', 'card', 'ted', 'boleto') AND created_at IS NOT NULL
), cur AS (
    SELECT * FROM transaction_versions
    QUALIFY row_number() OVER (PARTITION BY source_institution, type, created_at, id
                               ORDER BY version DESC, ingest_seq DESC) = 1
),
j AS (
    SELECT s.id AS sid, t.id AS tid, coalesce(s.id, t.id) AS id,
           coalesce(s.created_at, t.created_at) AS created_at,
           (s.amount IS DISTINCT FROM t.amount OR s.status IS DISTINCT FROM t.status
            OR s.type IS DISTINCT FROM t.type OR s.source_institution IS DISTINCT FROM t.source_institution
            OR s.destination_institution IS DISTINCT FROM t.destination_institution
            OR s.source_account_id IS DISTINCT FROM t.source_account_id
            OR s.destination_account_id IS DISTINCT FROM t.destination_account_id
            OR s.settled_at IS DISTINCT FROM t.settled_at) AS differs
    FROM ledger s FULL OUTER JOIN cur t ON s.id = t.id AND s.created_at = t.created_at
)
SELECT count(DISTINCT CASE WHEN sid IS NOT NULL THEN (id, created_at) END)::BIGINT AS source_rows,
       count(tid)::BIGINT AS target_rows,
       count(*) FILTER (WHERE tid IS NULL)::BIGINT AS missing_in_target,
       count(*) FILTER (WHERE sid IS NULL)::BIGINT AS extra_in_target,
       count(DISTINCT CASE WHEN sid IS NOT NULL AND tid IS NOT NULL AND differs THEN (id, created_at) END)::BIGINT AS differing,
       (count(*) FILTER (WHERE tid IS NULL) = 0 AND count(*) FILTER (WHERE sid IS NULL) = 0
        AND count(DISTINCT CASE WHEN sid IS NOT NULL AND tid IS NOT NULL AND differs THEN (id, created_at) END) = 0) AS in_sync
FROM j

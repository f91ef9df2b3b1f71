-- Success and failure rates per institution over the last 60 minutes.
WITH cur AS (
    SELECT * FROM transaction_versions
    QUALIFY row_number() OVER (PARTITION BY source_institution, type, created_at, id
                               ORDER BY version DESC, ingest_seq DESC) = 1
),
a AS (SELECT max(created_at) AS t FROM transaction_versions),
w AS (SELECT cur.* FROM cur, a WHERE cur.created_at > a.t - INTERVAL 60 MINUTE)
SELECT w.source_institution AS code, c.institution_name AS name, 60 AS window_minutes,
       count(*)::BIGINT AS total,
       count(*) FILTER (WHERE status = 'settled')::BIGINT AS settled,
       count(*) FILTER (WHERE status = 'failed')::BIGINT AS failed,
       round_even(count(*) FILTER (WHERE status = 'settled')::DOUBLE / count(*), 4)::DECIMAL(5,4) AS success_rate,
       round_even(count(*) FILTER (WHERE status = 'failed')::DOUBLE / count(*), 4)::DECIMAL(5,4) AS failure_rate
FROM w LEFT JOIN institution_configs c ON c.institution_code = w.source_institution
GROUP BY w.source_institution, c.institution_name ORDER BY code

-- Hourly Pix settled share per institution, today against a day earlier.
WITH cur AS (
    SELECT * FROM transaction_versions
    QUALIFY row_number() OVER (PARTITION BY source_institution, type, created_at, id
                               ORDER BY version DESC, ingest_seq DESC) = 1
),
a AS (SELECT max(created_at) AS t FROM transaction_versions),
p AS (
    SELECT cur.source_institution, date_trunc('hour', cur.created_at::TIMESTAMP) AS hour,
           cur.created_at > a.t - INTERVAL 24 HOUR AS today, cur.status
    FROM cur, a
    WHERE cur.type = 'pix' AND cur.created_at > a.t - INTERVAL 48 HOUR AND cur.created_at <= a.t
),
td AS (SELECT source_institution, hour, count(*) AS n, count(*) FILTER (WHERE status = 'settled') AS s
       FROM p WHERE today GROUP BY 1, 2),
yd AS (SELECT source_institution, hour + INTERVAL 24 HOUR AS hour, count(*) AS n,
              count(*) FILTER (WHERE status = 'settled') AS s
       FROM p WHERE NOT today GROUP BY 1, 2)
SELECT td.source_institution, c.institution_name AS institution, td.hour, td.n::BIGINT AS tx_today,
       round_even(100.0 * td.s / td.n, 2)::DECIMAL(5,2) AS success_pct_today,
       round_even(100.0 * yd.s / yd.n, 2)::DECIMAL(5,2) AS success_pct_yesterday,
       CASE WHEN yd.s > 0 THEN round_even(100.0 * (td.s::DOUBLE / td.n - yd.s::DOUBLE / yd.n)
                                          / (yd.s::DOUBLE / yd.n), 1) END::DECIMAL(12,1) AS delta_pct
FROM td LEFT JOIN yd USING (source_institution, hour)
LEFT JOIN institution_configs c ON c.institution_code = td.source_institution
ORDER BY td.source_institution, td.hour

-- Net position per due date; codes cut short get their leading zeros back.
WITH windows AS (
    SELECT lpad(institution_code, greatest(8, length(institution_code))::INT, '0') AS code,
           regexp_extract(settlement_window, '^D\+([0-9]+)$', 1)::INT AS days
    FROM institution_configs WHERE regexp_full_match(settlement_window, 'D\+[0-9]+')
), dated AS (
    SELECT DISTINCT l.id, l.created_at, l.amount, w.code AS payer,
           lpad(l.destination_institution, greatest(8, length(l.destination_institution))::INT, '0') AS payee,
           CAST(l.created_at AS DATE) + w.days AS due_date
    FROM ledger_transactions l
    JOIN windows w ON w.code = lpad(l.source_institution, greatest(8, length(l.source_institution))::INT, '0')
    WHERE l.created_at IS NOT NULL AND l.status = 'settled' AND l.amount > 0 AND l.type IN ('pix', 'card', 'ted', 'boleto')
), flows AS (
    SELECT due_date, payer AS institution_code, amount AS sent, 0 AS received FROM dated
    UNION ALL SELECT due_date, payee, 0, amount FROM dated
)
SELECT due_date, institution_code, sum(sent)::DECIMAL(28,2) AS sent,
       sum(received)::DECIMAL(28,2) AS received, (sum(received) - sum(sent))::DECIMAL(28,2) AS net
FROM flows GROUP BY due_date, institution_code

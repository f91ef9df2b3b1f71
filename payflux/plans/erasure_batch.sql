-- What each pending request finds; a payment counts once per request.
WITH asked AS (
    SELECT request_id, regexp_replace(document, '[^0-9]', '', 'g') AS digits
    FROM erasure_requests WHERE status = 'pending'
), held AS (
    SELECT a.request_id, c.id FROM asked a
    JOIN accounts c ON a.digits <> '' AND regexp_replace(c.holder_document, '[^0-9]', '', 'g') = a.digits
), known AS (
    SELECT a.request_id, u.id FROM asked a
    JOIN users u ON a.digits <> '' AND regexp_replace(u.document, '[^0-9]', '', 'g') = a.digits
), personal AS (
    SELECT DISTINCT * FROM ledger_transactions
    WHERE CASE WHEN json_valid(metadata) THEN json_type(metadata) = 'OBJECT' AND
        (list_contains(json_keys(metadata), 'cpf') OR list_contains(json_keys(metadata), 'holder_name')) END
), about AS (
    SELECT a.request_id, p.id, p.created_at FROM asked a JOIN personal p ON a.digits <> ''
       AND regexp_replace(json_extract_string(p.metadata, '$.cpf'), '[^0-9]', '', 'g') = a.digits
    UNION SELECT h.request_id, p.id, p.created_at
    FROM held h JOIN personal p ON h.id IN (p.source_account_id, p.destination_account_id)
), counted AS (
    SELECT request_id, (SELECT count(*) FROM held h WHERE h.request_id = a.request_id) AS accounts_masked,
           (SELECT count(*) FROM known k WHERE k.request_id = a.request_id) AS users_masked,
           (SELECT count(*) FROM about b WHERE b.request_id = a.request_id) AS payments_scrubbed
    FROM asked a
)
SELECT *, CASE WHEN accounts_masked + users_masked + payments_scrubbed > 0 THEN 'erased'
               ELSE 'not_found' END AS outcome
FROM counted

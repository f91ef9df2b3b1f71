-- Rows anonymized for the pending erasure requests.
WITH requested AS (
    SELECT DISTINCT regexp_replace(document, '[^0-9]', '', 'g') AS digits
    FROM erasure_requests WHERE status = 'pending' AND regexp_matches(document, '[0-9]')
)
SELECT 'accounts' AS table_name, id AS row_id FROM accounts
WHERE regexp_replace(holder_document, '[^0-9]', '', 'g') IN (SELECT digits FROM requested)
UNION ALL
SELECT 'users', CAST(id AS VARCHAR) FROM users
WHERE regexp_replace(document, '[^0-9]', '', 'g') IN (SELECT digits FROM requested)

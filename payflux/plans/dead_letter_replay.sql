-- What became of every source row that readable dead letters name.
WITH named AS (
    SELECT json_extract_string(payload, '$.id') AS id, failed_at FROM dead_letters
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload, '$.id') = 'VARCHAR' END
), found AS (
    SELECT l.id, coalesce(l.amount > 0 AND l.status IN ('pending', 'settled', 'failed', 'reversed')
             AND l.type IN ('pix', 'card', 'ted', 'boleto') AND l.created_at IS NOT NULL, false) AS valid,
           EXISTS (SELECT 1 FROM transaction_versions v
                   WHERE v.id = l.id AND v.created_at = l.created_at) AS held
    FROM ledger_transactions l
), state AS (
    SELECT id, bool_or(valid) AS valid, bool_or(valid AND NOT held) AS lacking FROM found GROUP BY id
)
SELECT n.id, count(*) AS letters, max(n.failed_at) AS last_failed_at,
       CASE WHEN any_value(s.valid) IS NULL THEN 'missing' WHEN NOT any_value(s.valid) THEN 'rejected'
            WHEN any_value(s.lacking) THEN 'replayed' ELSE 'present' END AS outcome
FROM named n LEFT JOIN state s ON s.id = n.id GROUP BY n.id

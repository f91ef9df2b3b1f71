-- Dead letters per UTC day and rule; a replayed payload counts as one source row.
SELECT CAST(failed_at AS DATE) AS day, trim(split_part(error, ':', 1)) AS rule,
       count(DISTINCT payload) AS source_rows, count(*) AS letters, max(failed_at) AS last_failed_at
FROM dead_letters GROUP BY ALL

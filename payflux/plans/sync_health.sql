-- Per sync job: runs, errors, latest status and lag, last success and rows written.
SELECT pipeline, count(*)::BIGINT AS runs, count(*) FILTER (WHERE status = 'error')::BIGINT AS error_runs,
       max(started_at)::TIMESTAMP AS last_started_at,
       arg_max(status, (started_at, finished_at, run_id)) AS last_status,
       arg_max(lag_seconds, (started_at, finished_at, run_id)) AS last_lag_s,
       max(finished_at) FILTER (WHERE status = 'ok')::TIMESTAMP AS last_success_at,
       sum(rows_written)::BIGINT AS rows_written_total
FROM sync_runs GROUP BY 1 ORDER BY 1

-- Per (job, minute): runs, max lag, rows read and written, error runs.
SELECT pipeline, date_trunc('minute', finished_at::TIMESTAMP) AS minute, count(*)::BIGINT AS runs,
       max(lag_seconds) AS max_lag_s, sum(rows_read)::BIGINT AS rows_read,
       sum(rows_written)::BIGINT AS rows_written,
       count(*) FILTER (WHERE status = 'error')::BIGINT AS error_runs
FROM sync_runs GROUP BY 1, 2 ORDER BY 1, 2

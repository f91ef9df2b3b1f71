-- Episodes where the past hour's highest sync lag stayed above 300 s for 5 minutes.
WITH b AS (SELECT date_trunc('minute', min(finished_at::TIMESTAMP)) AS lo,
                  date_trunc('minute', max(finished_at::TIMESTAMP)) + INTERVAL 60 MINUTE AS hi FROM sync_runs),
ticks AS (SELECT unnest(generate_series(b.lo, b.hi, INTERVAL 1 MINUTE)) AS t FROM b),
v AS (SELECT t, (SELECT max(lag_seconds) FROM sync_runs r
                 WHERE r.finished_at::TIMESTAMP > t - INTERVAL 60 MINUTE AND r.finished_at::TIMESTAMP <= t) AS value
      FROM ticks),
hi AS (SELECT t, value, epoch(t) / 60 - row_number() OVER (ORDER BY t) AS isl FROM v WHERE value > 300),
ep AS (SELECT min(t) AS pending_since, max(t) AS last_t, max(value) AS peak_lag_s FROM hi GROUP BY isl)
SELECT pending_since, pending_since + INTERVAL 5 MINUTE AS fired_at,
       CASE WHEN last_t < (SELECT hi FROM b) THEN last_t + INTERVAL 1 MINUTE END AS resolved_at,
       peak_lag_s
FROM ep WHERE last_t >= pending_since + INTERVAL 5 MINUTE ORDER BY pending_since

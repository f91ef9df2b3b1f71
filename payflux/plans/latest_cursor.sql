-- Committed cursor of each sync pass.
WITH p AS (SELECT * FROM (VALUES ('ts_to_ch_insert', 0), ('ts_to_ch_mutate', 1)) v(pipeline, o)),
c AS (
    SELECT * FROM sync_cursors
    QUALIFY row_number() OVER (PARTITION BY pipeline ORDER BY committed_at DESC, last_value DESC, last_id DESC) = 1
)
SELECT p.pipeline, coalesce(c.last_value::TIMESTAMP, TIMESTAMP '1970-01-01 00:00:00') AS last_value,
       coalesce(c.last_id, '00000000-0000-0000-0000-000000000000') AS last_id,
       c.rows_committed, c.committed_at::TIMESTAMP AS committed_at
FROM p LEFT JOIN c USING (pipeline) ORDER BY p.o

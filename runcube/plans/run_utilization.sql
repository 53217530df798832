-- CPU and memory use of each finished test run with a task family: samples
-- of its cluster and family inside [start, end), averaged per minute, then
-- summarized over the minutes.
WITH t AS (SELECT * FROM ({{run_timings}}) x),
runs AS (
    SELECT t.run_id, l.cluster, l.task_family, t.date_executed AS start_ts,
           make_timestamp((epoch_ms(t.date_executed) + t.wall_clock_ms) * 1000) AS end_ts
    FROM t JOIN run_logs l USING (run_id)
    WHERE l.task_family IS NOT NULL AND t.date_executed IS NOT NULL AND t.wall_clock_ms IS NOT NULL
),
metrics AS (SELECT unnest(['CpuUtilized', 'MemoryUtilized']) AS metric),
minutes AS (
    SELECT r.run_id, m.metric, date_trunc('minute', s.ts) AS minute, avg(s.value) AS v
    FROM runs r CROSS JOIN metrics m
    JOIN utilization_samples s ON s.cluster = r.cluster AND s.task_family = r.task_family
         AND s.metric = m.metric AND s.ts >= r.start_ts AND s.ts < r.end_ts
    GROUP BY ALL
)
SELECT r.run_id, m.metric, avg(x.v) AS average, max(x.v) AS max, min(x.v) AS min, count(x.v) AS points
FROM runs r CROSS JOIN metrics m
LEFT JOIN (SELECT * FROM minutes WHERE v IS NOT NULL) x ON x.run_id = r.run_id AND x.metric = m.metric
GROUP BY r.run_id, m.metric

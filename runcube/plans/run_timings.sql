-- Per finished test run: task durations (0 when a time is missing), their
-- sum and the wall clock from the earliest start to the latest end.
WITH runs AS (
    SELECT * FROM run_logs WHERE state NOT IN ('RUNNING', 'INITIALIZING')
),
tasks AS (
    SELECT run_id, unnest(CASE WHEN task_logs IS NOT NULL
                               THEN list_transform(task_logs, lambda t: {'s': t.start_time, 'e': t.end_time})
                               ELSE [{'s': run_log.start_time, 'e': run_log.end_time}] END) AS t
    FROM runs
),
parsed AS (
    SELECT run_id,
           epoch_ms(TRY_CAST(CASE WHEN regexp_matches(t.s, '(Z|[+-]\d{2}:?\d{2})$') THEN t.s ELSE t.s || 'Z' END
                             AS TIMESTAMPTZ)) AS s_ms,
           epoch_ms(TRY_CAST(CASE WHEN regexp_matches(t.e, '(Z|[+-]\d{2}:?\d{2})$') THEN t.e ELSE t.e || 'Z' END
                             AS TIMESTAMPTZ)) AS e_ms
    FROM tasks
),
per_run AS (
    SELECT run_id, count(*) AS n, sum(coalesce(e_ms - s_ms, 0)) AS total, min(s_ms) AS start_ms,
           max(e_ms) AS end_ms
    FROM parsed GROUP BY run_id
)
SELECT r.run_id, r.trs_id, r.version, CAST(r.run_id AS VARCHAR) AS execution_id, 'AGC' AS platform,
       CASE WHEN r.state = 'COMPLETE' THEN 'SUCCESSFUL' ELSE 'FAILED_RUNTIME_INVALID' END AS execution_status,
       make_timestamp(p.start_ms * 1000) AS date_executed,
       CAST(coalesce(p.n, 0) AS INTEGER) AS n_tasks, CAST(coalesce(p.total, 0) AS BIGINT) AS total_task_ms,
       CAST(p.end_ms - p.start_ms AS BIGINT) AS wall_clock_ms
FROM runs r LEFT JOIN per_run p USING (run_id)

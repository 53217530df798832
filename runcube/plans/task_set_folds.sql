-- Each surviving task set (rank-and-filter per version, platform and id)
-- with its task count, failed-task count and the folded status, date and
-- largest run time.
WITH usable AS (
    SELECT * FROM submissions
    WHERE platform <> 'ALL'
      AND NOT (run_executions IS NULL AND task_executions IS NULL AND validation_executions IS NULL)
),
set_rows AS (
    SELECT entity, registry, org, name, version, platform, file_time, file_path,
           generate_subscripts(task_executions, 1) AS pos, unnest(task_executions) AS ts
    FROM usable
),
kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY entity, registry, org, name, version, platform, ts.execution_id
                   ORDER BY file_time DESC, file_path DESC, pos DESC) AS rn
        FROM set_rows) WHERE rn = 1
)
SELECT entity, registry, org, name, version, platform, ts.execution_id AS execution_id,
       CAST(len(coalesce(ts.tasks, [])) AS INTEGER) AS n_tasks,
       CAST(len(list_filter(coalesce(ts.tasks, []), lambda t: t IS NULL OR t.execution_status IS NULL
                            OR t.execution_status <> 'SUCCESSFUL')) AS INTEGER) AS failed_tasks,
       CASE WHEN len(list_filter(coalesce(ts.tasks, []), lambda t: t IS NULL OR t.execution_status IS NULL
                                 OR t.execution_status <> 'SUCCESSFUL')) = 0
            THEN 'SUCCESSFUL' ELSE 'FAILED' END AS execution_status,
       list_min(list_transform(ts.tasks, lambda t: t.date_executed)) AS date_executed,
       list_max(list_transform(ts.tasks, lambda t: coalesce(CAST(t.execution_time_seconds AS BIGINT),
           CAST(floor(CASE WHEN regexp_matches(t.execution_time, '^-?PT(\d+H)?(\d+M)?(\d+(\.\d+)?S)?$')
                            AND t.execution_time NOT IN ('PT', '-PT') THEN
               (CASE WHEN starts_with(t.execution_time, '-') THEN -1 ELSE 1 END) *
               (coalesce(TRY_CAST(regexp_extract(t.execution_time, '(\d+)H', 1) AS DOUBLE), 0) * 3600
                + coalesce(TRY_CAST(regexp_extract(t.execution_time, '(\d+)M', 1) AS DOUBLE), 0) * 60
                + coalesce(TRY_CAST(regexp_extract(t.execution_time, '(\d+(\.\d+)?)S', 1) AS DOUBLE), 0))
           END) AS BIGINT)))) AS execution_time_seconds
FROM kept

-- Deduplicated run set per workflow entry (version left out of the key),
-- written as rank-and-filter; each survivor keeps its own version:
-- per (entry, platform, execution id) the element of the newest file wins
-- (ties: larger file path, then later array position); task sets are ranked
-- the same way on their own, then folded over their unnested tasks.
WITH usable AS (
    SELECT * FROM submissions
    WHERE platform <> 'ALL'
      AND NOT (run_executions IS NULL AND task_executions IS NULL AND validation_executions IS NULL)
),
run_rows AS (
    SELECT entity, registry, org, name, version, platform, file_time, file_path,
           generate_subscripts(run_executions, 1) AS pos, unnest(run_executions) AS r
    FROM usable
),
ranked_runs AS (
    SELECT *, row_number() OVER (
               PARTITION BY entity, registry, org, name, platform, r.execution_id
               ORDER BY file_time DESC, file_path DESC, pos DESC) AS rn
    FROM run_rows
    WHERE r.execution_status IS DISTINCT FROM 'ALL'
),
set_rows AS (
    SELECT entity, registry, org, name, version, platform, file_time, file_path,
           generate_subscripts(task_executions, 1) AS pos, unnest(task_executions) AS ts
    FROM usable
),
ranked_sets AS (
    SELECT *, row_number() OVER (
               PARTITION BY entity, registry, org, name, platform, ts.execution_id
               ORDER BY file_time DESC, file_path DESC, pos DESC) AS rn
    FROM set_rows
),
kept_sets AS (SELECT * FROM ranked_sets WHERE rn = 1),
task_rows AS (
    SELECT file_path, pos, unnest(ts.tasks) AS t FROM kept_sets
),
task_values AS (
    SELECT file_path, pos, t.date_executed AS date_executed, t.execution_status AS execution_status,
           t.execution_time_seconds AS stored, t.execution_time AS dur,
           t.memory_requirements_gb AS memory_gb, t.cpu_requirements AS cpu, t."cost"."value" AS cost_value
    FROM task_rows
),
run_values AS (
    SELECT entity, registry, org, name, version, platform, r.execution_id AS execution_id,
           r.date_executed AS date_executed, r.execution_status AS execution_status,
           r.execution_time_seconds AS stored, r.execution_time AS dur,
           r.memory_requirements_gb AS memory_gb, r.cpu_requirements AS cpu, r."cost"."value" AS cost_value,
           file_time
    FROM ranked_runs WHERE rn = 1
),
with_seconds AS (
    -- seconds: stored value, else the ISO-8601 duration rounded down
    SELECT *, coalesce(CAST(stored AS BIGINT), CAST(floor(
        CASE WHEN regexp_matches(dur, '^-?PT(\d+H)?(\d+M)?(\d+(\.\d+)?S)?$') AND dur NOT IN ('PT', '-PT') THEN
            (CASE WHEN starts_with(dur, '-') THEN -1 ELSE 1 END) *
            (coalesce(TRY_CAST(regexp_extract(dur, '(\d+)H', 1) AS DOUBLE), 0) * 3600
             + coalesce(TRY_CAST(regexp_extract(dur, '(\d+)M', 1) AS DOUBLE), 0) * 60
             + coalesce(TRY_CAST(regexp_extract(dur, '(\d+(\.\d+)?)S', 1) AS DOUBLE), 0))
        END) AS BIGINT)) AS secs
    FROM (SELECT 'run' AS src, entity, registry, org, name, version, platform, execution_id, date_executed,
                 execution_status, stored, dur, memory_gb, cpu, cost_value, file_time,
                 CAST(NULL AS VARCHAR) AS file_path, CAST(NULL AS BIGINT) AS pos
          FROM run_values
          UNION ALL
          SELECT 'task', NULL, NULL, NULL, NULL, NULL, NULL, NULL, date_executed, execution_status, stored, dur,
                 memory_gb, cpu, cost_value, NULL, file_path, pos
          FROM task_values)
),
folded AS (
    SELECT s.entity, s.registry, s.org, s.name, s.version, s.platform, s.ts.execution_id AS execution_id,
           min(w.date_executed) AS date_executed,
           CASE WHEN count(w.file_path) = count(CASE WHEN w.execution_status = 'SUCCESSFUL' THEN 1 END)
                THEN 'SUCCESSFUL' ELSE 'FAILED' END AS execution_status,
           max(w.secs) AS execution_time_seconds, max(w.memory_gb) AS memory_gb, max(w.cpu) AS cpu,
           max(w.cost_value) AS cost_value, s.file_time
    FROM kept_sets s LEFT JOIN (SELECT * FROM with_seconds WHERE src = 'task') w
      ON w.file_path = s.file_path AND w.pos = s.pos
    GROUP BY s.entity, s.registry, s.org, s.name, s.version, s.platform, s.ts.execution_id, s.file_time,
             s.file_path, s.pos
)
SELECT entity, registry, org, name, version, platform, execution_id, 'run' AS kind, date_executed,
       execution_status, secs AS execution_time_seconds, memory_gb, cpu, cost_value, file_time
FROM with_seconds WHERE src = 'run'
UNION ALL
SELECT entity, registry, org, name, version, platform, execution_id, 'task_set', date_executed,
       execution_status, execution_time_seconds, memory_gb, cpu, cost_value, file_time
FROM folded

-- Executions with unusable values per platform and submitter; runs and tasks
-- are unnested apart from the submissions and joined back as totals.
WITH elements AS (
    SELECT platform, owner, unnest(run_executions) AS e FROM submissions
    UNION ALL
    SELECT platform, owner, unnest(ts.tasks) FROM (SELECT platform, owner, unnest(task_executions) AS ts FROM submissions) t
),
parts AS (
    SELECT platform, owner, e.execution_status AS status, e.date_executed AS ran, e.execution_time AS dur,
           e.execution_time_seconds AS stored, e.memory_requirements_gb AS memory, e.cpu_requirements AS cpu,
           e.cost.value AS cost,
           regexp_matches(e.execution_time, '^[-+]?P(\d+D)?(T(\d+H)?(\d+M)?(\d+(\.\d+)?S)?)?$')
               AND regexp_matches(e.execution_time, '\d[DHMS]') AND NOT regexp_matches(e.execution_time, 'T$') AS readable
    FROM elements
),
faults AS (
    SELECT platform, owner,
           status IS NULL OR status NOT IN ('SUCCESSFUL', 'FAILED', 'FAILED_RUNTIME_INVALID', 'FAILED_SEMANTIC_INVALID',
                                            'ABORTED') AS s,
           ran IS NULL OR NOT regexp_matches(ran, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$')
               OR TRY_CAST(ran AS TIMESTAMPTZ) IS NULL AS d,
           CASE WHEN stored IS NOT NULL THEN stored < 0
                WHEN dur IS NULL THEN false
                WHEN NOT readable THEN true
                ELSE starts_with(dur, '-') AND regexp_matches(dur, '[1-9]') END AS t,
           coalesce(memory < 0, false) OR coalesce(cpu < 0, false) OR coalesce(cost < 0, false) AS m
    FROM parts
),
counted AS (
    SELECT platform, owner, count(*) AS n, count_if(s) AS s, count_if(d) AS d, count_if(t) AS t, count_if(m) AS m,
           count_if(NOT (s OR d OR t OR m)) AS clean
    FROM faults GROUP BY ALL
),
files AS (
    SELECT platform, owner, count(*) AS n,
           count_if(run_executions IS NULL AND task_executions IS NULL AND validation_executions IS NULL) AS legacy
    FROM submissions GROUP BY ALL
)
SELECT f.platform, f.owner, f.n AS submissions, f.legacy, coalesce(c.n, 0) AS executions, coalesce(c.s, 0) AS bad_status,
       coalesce(c.d, 0) AS bad_date, coalesce(c.t, 0) AS bad_time, coalesce(c.m, 0) AS bad_measure,
       coalesce(c.clean, 0) AS clean
FROM files f LEFT JOIN counted c ON f.platform IS NOT DISTINCT FROM c.platform AND f.owner IS NOT DISTINCT FROM c.owner

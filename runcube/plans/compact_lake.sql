-- Elements that deduplication keeps per version and platform, and all others of the usable submissions.
WITH usable AS (
    SELECT entity, registry, org, name, version, platform, count(*) AS submissions,
           sum(coalesce(len(run_executions), 0) + coalesce(len(task_executions), 0)
               + coalesce(len(validation_executions), 0)) AS elements
    FROM submissions
    WHERE platform <> 'ALL'
      AND NOT (run_executions IS NULL AND task_executions IS NULL AND validation_executions IS NULL)
    GROUP BY ALL
),
runs AS (
    SELECT entity, registry, org, name, version, platform, count(CASE WHEN kind = 'run' THEN 1 END) AS runs,
           count(CASE WHEN kind = 'task_set' THEN 1 END) AS task_sets
    FROM ({{version_runs}}) GROUP BY ALL
),
validations AS (
    SELECT entity, registry, org, name, version, platform, count(*) AS validations FROM ({{validation_set}}) GROUP BY ALL
)
SELECT entity, registry, org, name, version, platform, submissions, coalesce(runs, 0) AS runs,
       coalesce(task_sets, 0) AS task_sets, coalesce(validations, 0) AS validations,
       CAST(elements - coalesce(runs, 0) - coalesce(task_sets, 0) - coalesce(validations, 0) AS BIGINT) AS removed
FROM usable
LEFT JOIN runs USING (entity, registry, org, name, version, platform)
LEFT JOIN validations USING (entity, registry, org, name, version, platform)

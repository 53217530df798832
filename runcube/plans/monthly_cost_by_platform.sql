-- Monthly (local UTC-4) run cost per platform and currency over the
-- deduplicated runs of each version (task sets left out).
WITH usable AS (
    SELECT * FROM submissions
    WHERE platform <> 'ALL'
      AND NOT (run_executions IS NULL AND task_executions IS NULL AND validation_executions IS NULL)
),
rows AS (
    SELECT entity, registry, org, name, version, platform, file_time, file_path,
           generate_subscripts(run_executions, 1) AS pos, unnest(run_executions) AS r
    FROM usable
),
kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY entity, registry, org, name, version, platform, r.execution_id
                   ORDER BY file_time DESC, file_path DESC, pos DESC) AS rn
        FROM rows WHERE r.execution_status IS DISTINCT FROM 'ALL') WHERE rn = 1
)
SELECT platform,
       CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor((epoch(TRY_CAST(r.date_executed AS TIMESTAMPTZ)) - 4 * 3600) / 86400) AS INTEGER)) AS DATE) AS month,
       r."cost".currency AS currency, count(*) AS runs, sum(r."cost"."value") AS total_cost
FROM kept
WHERE r."cost"."value" IS NOT NULL
  AND regexp_matches(r.date_executed, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$')
  AND TRY_CAST(r.date_executed AS TIMESTAMPTZ) IS NOT NULL
GROUP BY ALL

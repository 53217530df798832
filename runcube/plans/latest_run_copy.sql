-- Run ids repeated within a version: number of copies, the submission of
-- the newest copy (first by rank) and whether the copies disagree on status.
WITH rows AS (
    SELECT entity, registry, org, name, version, platform, file_time, file_path, submission_id,
           generate_subscripts(run_executions, 1) AS pos, unnest(run_executions) AS r
    FROM submissions WHERE platform <> 'ALL'
),
ranked AS (
    SELECT *, row_number() OVER (
               PARTITION BY entity, registry, org, name, version, platform, r.execution_id
               ORDER BY file_time DESC, file_path DESC, pos DESC) AS rn,
           count(*) OVER (PARTITION BY entity, registry, org, name, version, platform, r.execution_id) AS copies
    FROM rows WHERE r.execution_id IS NOT NULL
)
SELECT entity, registry, org, name, version, platform, r.execution_id AS execution_id,
       any_value(copies) AS copies,
       max(CASE WHEN rn = 1 THEN submission_id END) AS winner_submission_id,
       count(DISTINCT coalesce(r.execution_status, chr(0) || 'null')) > 1 AS status_changed
FROM ranked WHERE copies >= 2
GROUP BY entity, registry, org, name, version, platform, r.execution_id

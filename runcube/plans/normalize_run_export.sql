-- Validate each run-export row (first failed check wins) and convert the
-- passing ones into run records on the TERRA platform.
WITH e AS (
    SELECT export_row_id,
           regexp_replace(coalesce(workflow_id, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS id,
           regexp_replace(coalesce(status, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS st,
           regexp_replace(coalesce(workflow_start, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS start,
           regexp_replace(coalesce(workflow_runtime_minutes, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS minutes
    FROM run_exports
),
c AS (
    SELECT *,
           regexp_extract(start, '^(\d{4}-\d{2}-\d{2}) (\d{2}:\d{2}:\d{2})(\.(\d+))?( \S+)?$', 1) AS d,
           regexp_extract(start, '^(\d{4}-\d{2}-\d{2}) (\d{2}:\d{2}:\d{2})(\.(\d+))?( \S+)?$', 2) AS t,
           regexp_extract(start, '^(\d{4}-\d{2}-\d{2}) (\d{2}:\d{2}:\d{2})(\.(\d+))?( \S+)?$', 4) AS f
    FROM e
),
r AS (
    SELECT *, CASE WHEN id = '' THEN 'blank_id'
                   WHEN start = '' THEN 'blank_start'
                   WHEN st = '' THEN 'blank_status'
                   WHEN st NOT IN ('Succeeded', 'Failed', 'Aborted') THEN 'unknown_status'
                   WHEN d = '' OR TRY_CAST(d || ' ' || t AS TIMESTAMP) IS NULL THEN 'bad_date' END AS reason,
              rpad(f, 6, '0') AS f6
    FROM c
)
SELECT export_row_id, reason,
       CASE WHEN reason IS NULL THEN id END AS execution_id,
       CASE WHEN reason IS NULL THEN CASE st WHEN 'Succeeded' THEN 'SUCCESSFUL' WHEN 'Failed' THEN 'FAILED'
                                              ELSE 'ABORTED' END END AS execution_status,
       CASE WHEN reason IS NULL THEN d || 'T' || t ||
            CASE WHEN f6 = '000000' THEN '' WHEN substr(f6, 4, 3) = '000' THEN '.' || substr(f6, 1, 3)
                 ELSE '.' || f6 END || 'Z' END AS date_executed,
       CASE WHEN reason IS NULL AND minutes <> '' THEN 'PT' || minutes || 'M' END AS execution_time,
       CASE WHEN reason IS NULL THEN 'TERRA' END AS platform
FROM r

-- Latest copy of each validation per entry (version left out of the key), platform and execution id
-- (rank and filter), tool version 'ALL' and null tools dropped first.
WITH rows AS (
    SELECT entity, registry, org, name, version, platform, file_time, file_path,
           generate_subscripts(validation_executions, 1) AS pos, unnest(validation_executions) AS v
    FROM submissions
    WHERE platform <> 'ALL'
      AND NOT (run_executions IS NULL AND task_executions IS NULL AND validation_executions IS NULL)
)
SELECT entity, registry, org, name, version, platform, v.execution_id AS execution_id,
       v.date_executed AS date_executed, v.validator_tool AS validator_tool,
       v.validator_tool_version AS validator_tool_version, v.is_valid AS is_valid,
       v.error_message AS error_message
FROM (SELECT *, row_number() OVER (
                 PARTITION BY entity, registry, org, name, platform, v.execution_id
                 ORDER BY file_time DESC, file_path DESC, pos DESC) AS rn
      FROM rows
      WHERE v.validator_tool IS NOT NULL AND v.validator_tool_version IS DISTINCT FROM 'ALL')
WHERE rn = 1

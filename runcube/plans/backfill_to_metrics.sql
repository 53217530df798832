-- Version metrics over the lake and the accepted result files together; later files correct earlier ones and the lake.
WITH files AS ({{backfill_results}}),
docs AS (
    SELECT f.*, row_number() OVER (ORDER BY r.file_time, r.result_id) AS place, json_transform(r.content, '{
        "runExecutions": [{"executionId": "VARCHAR", "dateExecuted": "VARCHAR", "executionStatus": "VARCHAR",
            "executionTime": "VARCHAR", "executionTimeSeconds": "INTEGER", "memoryRequirementsGB": "DOUBLE",
            "cpuRequirements": "INTEGER", "cost": {"value": "DOUBLE", "currency": "VARCHAR"}}],
        "taskExecutions": [{"executionId": "VARCHAR", "taskExecutions": [{"executionId": "VARCHAR",
            "dateExecuted": "VARCHAR", "executionStatus": "VARCHAR", "executionTime": "VARCHAR",
            "executionTimeSeconds": "INTEGER", "memoryRequirementsGB": "DOUBLE", "cpuRequirements": "INTEGER",
            "cost": {"value": "DOUBLE", "currency": "VARCHAR"}}]}]}') AS d
    FROM files f JOIN result_files r USING (result_id) WHERE outcome = 'accepted'
),
together AS (
    SELECT entity, registry, org, name, version, platform, file_time, file_path,
           run_executions, task_executions, validation_executions, submission_id
    FROM submissions
    UNION ALL
    SELECT entity, registry, org, name, version, platform,
           (SELECT max(file_time) FROM submissions) + to_seconds(place), 'joined/' || place,
           list_transform(d.runExecutions, lambda x: {'execution_id': x.executionId, 'date_executed': x.dateExecuted,
               'execution_status': x.executionStatus, 'execution_time': x.executionTime,
               'execution_time_seconds': x.executionTimeSeconds, 'memory_requirements_gb': x.memoryRequirementsGB,
               'cpu_requirements': x.cpuRequirements, 'cost': x.cost, 'region': CAST(NULL AS VARCHAR),
               'additional_properties': CAST(NULL AS VARCHAR)}),
           list_transform(d.taskExecutions, lambda t: {'execution_id': t.executionId, 'tasks': list_transform(t.taskExecutions,
               lambda x: {'execution_id': x.executionId, 'date_executed': x.dateExecuted,
               'execution_status': x.executionStatus, 'execution_time': x.executionTime,
               'execution_time_seconds': x.executionTimeSeconds, 'memory_requirements_gb': x.memoryRequirementsGB,
               'cpu_requirements': x.cpuRequirements, 'cost': x.cost, 'region': CAST(NULL AS VARCHAR),
               'additional_properties': CAST(NULL AS VARCHAR)})}),
           [], -place
    FROM docs
),
before AS ({{status_counts}}),
metrics AS (WITH submissions AS (SELECT * FROM together) SELECT * FROM ({{aggregate_version_metrics}}) m),
runs AS (WITH submissions AS (SELECT * FROM together) SELECT * FROM ({{version_runs}}) r),
added AS (SELECT * FROM runs WHERE file_time > (SELECT max(file_time) FROM submissions))
SELECT m.*, (SELECT count(a.execution_status) FROM added a
             WHERE a.entity = m.entity AND a.registry = m.registry AND a.org = m.org AND a.name = m.name
               AND a.version = m.version AND m.platform IN ('ALL', a.platform)
               AND m.execution_status IN ('ALL', a.execution_status)) AS new_runs,
       coalesce(b.run_count, 0) AS runs_before
FROM metrics m LEFT JOIN before b USING (entity, registry, org, name, version, platform, execution_status)

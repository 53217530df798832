-- Test runs per version and log state, finished ones and ones without a task family.
SELECT trs_id, version, state, count(*) AS runs,
       count(CASE WHEN state NOT IN ('RUNNING', 'INITIALIZING') THEN 1 END) AS finished,
       count(CASE WHEN task_family IS NULL THEN 1 END) AS missing_family
FROM run_logs GROUP BY ALL

-- Minimum, average, maximum and non-null count of four run measures per
-- version CUBE(platform, status) group with at least one non-null status.
SELECT entity, registry, org, name, version,
       CASE WHEN grouping(platform) = 1 THEN 'ALL' ELSE platform END AS platform,
       CASE WHEN grouping(execution_status) = 1 THEN 'ALL' ELSE execution_status END AS execution_status,
       min(CAST(execution_time_seconds AS DOUBLE)) AS seconds_min,
       avg(CAST(execution_time_seconds AS DOUBLE)) AS seconds_avg,
       max(CAST(execution_time_seconds AS DOUBLE)) AS seconds_max,
       count(execution_time_seconds) AS seconds_n,
       min(CAST(cpu AS DOUBLE)) AS cpu_min, avg(CAST(cpu AS DOUBLE)) AS cpu_avg,
       max(CAST(cpu AS DOUBLE)) AS cpu_max, count(cpu) AS cpu_n,
       min(memory_gb) AS memory_gb_min, avg(memory_gb) AS memory_gb_avg,
       max(memory_gb) AS memory_gb_max, count(memory_gb) AS memory_gb_n,
       min(cost_value) AS cost_min, avg(cost_value) AS cost_avg, max(cost_value) AS cost_max,
       count(cost_value) AS cost_n
FROM ({{version_runs}}) runs
GROUP BY entity, registry, org, name, version, CUBE(platform, execution_status)
HAVING count(execution_status) > 0

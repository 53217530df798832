-- Run counts per version over CUBE(platform, status); subtotals are labelled
-- 'ALL' by grouping(), and groups without a non-null status are dropped.
SELECT entity, registry, org, name, version,
       CASE WHEN grouping(platform) = 1 THEN 'ALL' ELSE platform END AS platform,
       CASE WHEN grouping(execution_status) = 1 THEN 'ALL' ELSE execution_status END AS execution_status,
       count(execution_status) AS run_count
FROM ({{version_runs}}) runs
GROUP BY entity, registry, org, name, version, CUBE(platform, execution_status)
HAVING count(execution_status) > 0

-- Run execution ids found in two or more versions of one entry.
WITH r AS (
    SELECT entity, registry, org, name, platform, version, unnest(run_executions) AS x
    FROM submissions WHERE platform <> 'ALL'
)
SELECT entity, registry, org, name, platform, x.execution_id AS execution_id,
       list_sort(list(DISTINCT version)) AS versions, count(*) AS copies
FROM r WHERE x.execution_id IS NOT NULL
GROUP BY entity, registry, org, name, platform, x.execution_id
HAVING count(DISTINCT version) >= 2

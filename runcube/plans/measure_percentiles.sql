-- Exact 5th, 50th and 95th percentiles (the value at rank ceil(q * n), at
-- least 1) of four run measures per version cube group. Each run is copied
-- into its four cube groups, then values are ranked inside each group.
WITH runs AS (SELECT * FROM ({{version_runs}}) v),
cells AS (
    SELECT entity, registry, org, name, version, p AS platform, s AS execution_status,
           execution_status AS raw_status, execution_time_seconds, cpu, memory_gb, cost_value
    FROM runs,
         (SELECT unnest([false, true]) AS all_p) a,
         (SELECT unnest([false, true]) AS all_s) b,
         LATERAL (SELECT CASE WHEN all_p THEN 'ALL' ELSE platform END AS p,
                         CASE WHEN all_s THEN 'ALL' ELSE execution_status END AS s)
),
groups AS (
    SELECT entity, registry, org, name, version, platform, execution_status
    FROM cells WHERE execution_status IS NOT NULL
    GROUP BY ALL HAVING count(raw_status) > 0
),
vals AS (
    SELECT entity, registry, org, name, version, platform, execution_status, m, x,
           row_number() OVER (PARTITION BY entity, registry, org, name, version, platform, execution_status, m
                              ORDER BY x) AS rk,
           count(*) OVER (PARTITION BY entity, registry, org, name, version, platform, execution_status, m) AS n
    FROM (SELECT entity, registry, org, name, version, platform, execution_status, 'seconds' AS m,
                 CAST(execution_time_seconds AS DOUBLE) AS x FROM cells
          UNION ALL SELECT entity, registry, org, name, version, platform, execution_status, 'cpu',
                 CAST(cpu AS DOUBLE) FROM cells
          UNION ALL SELECT entity, registry, org, name, version, platform, execution_status, 'memory_gb',
                 memory_gb FROM cells
          UNION ALL SELECT entity, registry, org, name, version, platform, execution_status, 'cost',
                 cost_value FROM cells)
    WHERE x IS NOT NULL AND execution_status IS NOT NULL
),
picked AS (
    SELECT entity, registry, org, name, version, platform, execution_status, m,
           max(CASE WHEN rk = greatest(ceil(0.05 * n), 1) THEN x END) AS p05,
           max(CASE WHEN rk = greatest(ceil(0.5 * n), 1) THEN x END) AS p50,
           max(CASE WHEN rk = greatest(ceil(0.95 * n), 1) THEN x END) AS p95
    FROM vals GROUP BY ALL
)
SELECT g.entity, g.registry, g.org, g.name, g.version, g.platform, g.execution_status,
       s.p05 AS seconds_p05, s.p50 AS seconds_p50, s.p95 AS seconds_p95,
       c.p05 AS cpu_p05, c.p50 AS cpu_p50, c.p95 AS cpu_p95,
       mm.p05 AS memory_gb_p05, mm.p50 AS memory_gb_p50, mm.p95 AS memory_gb_p95,
       k.p05 AS cost_p05, k.p50 AS cost_p50, k.p95 AS cost_p95
FROM groups g
LEFT JOIN picked s ON s.m = 'seconds' AND s.entity = g.entity AND s.registry = g.registry AND s.org = g.org
     AND s.name = g.name AND s.version = g.version AND s.platform = g.platform
     AND s.execution_status = g.execution_status
LEFT JOIN picked c ON c.m = 'cpu' AND c.entity = g.entity AND c.registry = g.registry AND c.org = g.org
     AND c.name = g.name AND c.version = g.version AND c.platform = g.platform
     AND c.execution_status = g.execution_status
LEFT JOIN picked mm ON mm.m = 'memory_gb' AND mm.entity = g.entity AND mm.registry = g.registry
     AND mm.org = g.org AND mm.name = g.name AND mm.version = g.version AND mm.platform = g.platform
     AND mm.execution_status = g.execution_status
LEFT JOIN picked k ON k.m = 'cost' AND k.entity = g.entity AND k.registry = g.registry AND k.org = g.org
     AND k.name = g.name AND k.version = g.version AND k.platform = g.platform
     AND k.execution_status = g.execution_status

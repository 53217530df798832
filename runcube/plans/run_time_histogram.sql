-- Dense 61-bin run-time histogram per version cube group. A run falls in bin
-- i when edge[i] <= seconds < edge[i+1]; null and negative values in none.
WITH edges AS (
    -- Run-time histogram edges in seconds, then +infinity.
    SELECT [0.0, 10, 12, 14, 17, 21, 25, 30, 36, 42, 50, 60, 72, 87, 105, 125, 150, 180, 215, 255, 300,
            360, 425, 505, 600, 720, 870, 1050, 1250, 1500, 1800, 2150, 2550, 3000, 3600, 4320, 5220,
            6300, 7500, 9000, 10800, 12900, 15300, 18000, 21600, 25500, 30300, 36000, 43200, 52200,
            63000, 75000, 90000, 108000, 129000, 153000, 180000, 216000, 255000, 303000, 360000,
            CAST('Infinity' AS DOUBLE)] AS e
),
cells AS (
    SELECT entity, registry, org, name, version, CASE WHEN all_p THEN 'ALL' ELSE platform END AS platform,
           CASE WHEN all_s THEN 'ALL' ELSE execution_status END AS execution_status,
           execution_status AS raw_status,
           CASE WHEN execution_time_seconds >= 0
                THEN len(list_filter(e, lambda x: x <= execution_time_seconds)) - 1 END AS bin
    FROM ({{version_runs}}) v, edges,
         (SELECT unnest([false, true]) AS all_p), (SELECT unnest([false, true]) AS all_s)
),
groups AS (
    SELECT entity, registry, org, name, version, platform, execution_status FROM cells
    WHERE execution_status IS NOT NULL GROUP BY ALL HAVING count(raw_status) > 0
),
bins AS (SELECT unnest(range(61)) AS bin),
counted AS (
    SELECT g.entity, g.registry, g.org, g.name, g.version, g.platform, g.execution_status, b.bin,
           count(c.bin) AS n
    FROM groups g CROSS JOIN bins b
    LEFT JOIN cells c ON c.entity = g.entity AND c.registry = g.registry AND c.org = g.org AND c.name = g.name
         AND c.version = g.version AND c.platform = g.platform AND c.execution_status = g.execution_status
         AND c.bin = b.bin
    GROUP BY ALL
)
SELECT c.entity, c.registry, c.org, c.name, c.version, c.platform, c.execution_status,
       any_value(edges.e) AS edges, list(c.n ORDER BY c.bin) AS frequencies
FROM counted c, edges
GROUP BY c.entity, c.registry, c.org, c.name, c.version, c.platform, c.execution_status

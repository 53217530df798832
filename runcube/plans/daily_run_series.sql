-- Dense daily run counts per version cube group: 63 local (UTC-4) days, the
-- last one holding 2025-02-01T00:00Z. Each run is copied into its four cube
-- groups; every (group, bin) pair is generated and counted by a left join.
WITH runs AS (
    SELECT *, CASE WHEN regexp_matches(date_executed,
                  '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$')
              THEN DATE '1970-01-01' + CAST(floor((epoch(TRY_CAST(date_executed AS TIMESTAMPTZ)) - 4 * 3600) / 86400) AS INTEGER)
              END AS local_day
    FROM ({{version_runs}}) v
),
cells AS (
    SELECT entity, registry, org, name, version, CASE WHEN all_p THEN 'ALL' ELSE platform END AS platform,
           CASE WHEN all_s THEN 'ALL' ELSE execution_status END AS execution_status,
           execution_status AS raw_status,
           63 - 1 - (DATE '2025-01-31' - local_day) AS bin
    FROM runs, (SELECT unnest([false, true]) AS all_p), (SELECT unnest([false, true]) AS all_s)
),
groups AS (
    SELECT entity, registry, org, name, version, platform, execution_status FROM cells
    WHERE execution_status IS NOT NULL GROUP BY ALL HAVING count(raw_status) > 0
),
bins AS (SELECT unnest(range(63)) AS bin),
counted AS (
    SELECT g.entity, g.registry, g.org, g.name, g.version, g.platform, g.execution_status, b.bin,
           count(c.bin) AS n
    FROM groups g CROSS JOIN bins b
    LEFT JOIN cells c ON c.entity = g.entity AND c.registry = g.registry AND c.org = g.org AND c.name = g.name
         AND c.version = g.version AND c.platform = g.platform AND c.execution_status = g.execution_status
         AND c.bin = b.bin
    GROUP BY ALL
)
SELECT entity, registry, org, name, version, platform, execution_status, list(n ORDER BY bin) AS counts,
       TIMESTAMPTZ '2024-11-30 04:00:00+00' AS begins, TIMESTAMPTZ '2025-02-01 04:00:00+00' AS ends
FROM counted GROUP BY ALL

-- Each version beside the one before it on the same platform; the median is
-- picked by rank among the successful runs.
WITH r AS (
    SELECT *, TRY_CAST(date_executed AS TIMESTAMPTZ) AS ran FROM ({{version_runs}}) v
    WHERE execution_status IS NOT NULL
      AND regexp_matches(date_executed, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$')
),
timed AS (
    SELECT entity, registry, org, name, platform, version, execution_time_seconds AS s,
           row_number() OVER w AS k, count(*) OVER (PARTITION BY entity, registry, org, name, platform, version) AS n
    FROM r WHERE ran IS NOT NULL AND execution_status = 'SUCCESSFUL' AND execution_time_seconds IS NOT NULL
    WINDOW w AS (PARTITION BY entity, registry, org, name, platform, version ORDER BY execution_time_seconds)
),
medians AS (SELECT * FROM timed WHERE k = (n + 1) // 2),
versions AS (
    SELECT entity, registry, org, name, platform, version, min(ran) AS first_run, count(*) AS runs,
           100.0 * count_if(execution_status = 'SUCCESSFUL') / count(*) AS pct
    FROM r WHERE ran IS NOT NULL GROUP BY ALL
),
ordered AS (
    SELECT v.*, CAST(m.s AS DOUBLE) AS med,
           row_number() OVER (PARTITION BY v.entity, v.registry, v.org, v.name, v.platform ORDER BY first_run, v.version) AS nr
    FROM versions v LEFT JOIN medians m
      ON (v.entity, v.registry, v.org, v.name, v.platform, v.version)
         IS NOT DISTINCT FROM (m.entity, m.registry, m.org, m.name, m.platform, m.version)
)
SELECT a.entity, a.registry, a.org, a.name, a.platform, a.version, make_timestamp(epoch_us(a.first_run)) AS first_run,
       a.runs, a.pct AS success_pct, a.med AS median_seconds, b.version AS previous_version,
       b.pct AS previous_success_pct, CASE WHEN b.med > 0 THEN a.med / b.med END AS slowdown
FROM ordered a LEFT JOIN ordered b
  ON (a.entity, a.registry, a.org, a.name, a.platform) IS NOT DISTINCT FROM (b.entity, b.registry, b.org, b.name, b.platform)
 AND b.nr = a.nr - 1

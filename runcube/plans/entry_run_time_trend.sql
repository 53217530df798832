-- Exact run-time percentiles per entry over the twelve months (at UTC-4) that end with each month of successful runs.
WITH runs AS (
    SELECT entity, registry, org, name, CAST(execution_time_seconds AS DOUBLE) AS secs,
           CAST(date_trunc('month', TRY_CAST(date_executed AS TIMESTAMPTZ) AT TIME ZONE 'UTC' - INTERVAL 4 HOUR) AS DATE) AS month
    FROM ({{entry_runs}})
    WHERE execution_status = 'SUCCESSFUL' AND execution_time_seconds IS NOT NULL
      AND regexp_matches(date_executed, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$')
),
months AS (
    SELECT entity, registry, org, name, month, count(*) AS month_runs FROM runs WHERE month IS NOT NULL GROUP BY ALL
)
SELECT m.entity, m.registry, m.org, m.name, m.month, m.month_runs, count(*) AS year_runs,
       percentile_disc(0.05) WITHIN GROUP (ORDER BY r.secs) AS p05,
       percentile_disc(0.5) WITHIN GROUP (ORDER BY r.secs) AS p50,
       percentile_disc(0.95) WITHIN GROUP (ORDER BY r.secs) AS p95
FROM months m JOIN runs r
  ON r.entity = m.entity AND r.registry = m.registry AND r.org = m.org AND r.name = m.name
 AND r.month <= m.month AND r.month > m.month - INTERVAL 12 MONTH
GROUP BY ALL

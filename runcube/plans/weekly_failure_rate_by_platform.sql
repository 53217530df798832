-- Weekly (local UTC-4, from Sunday) share of failed runs per platform.
WITH r AS (
    SELECT platform, execution_status,
           DATE '1970-01-01' + CAST(floor((epoch(TRY_CAST(date_executed AS TIMESTAMPTZ)) - 4 * 3600) / 86400) AS INTEGER) AS d
    FROM ({{version_runs}}) v
    WHERE execution_status IS NOT NULL
      AND regexp_matches(date_executed, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$')
      AND TRY_CAST(date_executed AS TIMESTAMPTZ) IS NOT NULL
)
SELECT platform, CAST(d - CAST(dayofweek(d) AS INTEGER) AS DATE) AS week, count(*) AS runs,
       count(CASE WHEN starts_with(execution_status, 'FAILED') THEN 1 END) AS failed,
       100.0 * count(CASE WHEN starts_with(execution_status, 'FAILED') THEN 1 END) / count(*) AS failed_pct
FROM r GROUP BY ALL

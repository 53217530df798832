-- Runs per platform and UTC month of submission, with those submitted 30 or
-- more whole days after they ran.
WITH r AS (
    SELECT platform, file_time,
           CAST(floor((epoch(file_time) - epoch(TRY_CAST(date_executed AS TIMESTAMPTZ))) / 86400) AS BIGINT) AS lag_days
    FROM ({{version_runs}}) v
    WHERE regexp_matches(date_executed, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$')
      AND TRY_CAST(date_executed AS TIMESTAMPTZ) IS NOT NULL
)
SELECT platform, CAST(date_trunc('month', CAST(timezone('UTC', file_time) AS DATE)) AS DATE) AS file_month,
       count(*) AS runs, count(CASE WHEN lag_days >= 30 THEN 1 END) AS late, max(lag_days) AS max_lag_days
FROM r GROUP BY ALL

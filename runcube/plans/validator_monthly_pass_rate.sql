-- Monthly (UTC) validation pass rate per validator over the version-grain
-- validation set.
SELECT validator_tool,
       CAST(date_trunc('month', CAST(timezone('UTC', TRY_CAST(date_executed AS TIMESTAMPTZ)) AS DATE)) AS DATE) AS month,
       count(*) AS runs, count(CASE WHEN is_valid THEN 1 END) AS passed,
       100.0 * count(CASE WHEN is_valid THEN 1 END) / count(*) AS pass_pct
FROM ({{validation_set}}) v
WHERE regexp_matches(date_executed, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$')
      AND TRY_CAST(date_executed AS TIMESTAMPTZ) IS NOT NULL
GROUP BY ALL

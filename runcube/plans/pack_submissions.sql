-- Accepted exported runs packed 50 to a submission per version and platform,
-- in date, execution id and export row order.
WITH a AS (
    SELECT *, row_number() OVER (PARTITION BY trs_id, version, platform
                                 ORDER BY date_executed, execution_id, export_row_id) AS r
    FROM ({{submit_run_exports}}) s WHERE outcome = 'accepted'
)
SELECT trs_id, version, platform, CAST((r - 1) // 50 AS INTEGER) AS chunk, count(*) AS n_runs,
       arg_min(execution_id, r) AS first_execution_id, arg_max(execution_id, r) AS last_execution_id
FROM a GROUP BY ALL

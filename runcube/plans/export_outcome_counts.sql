-- Rows per export file, outcome and reason of the run-export ingest.
SELECT e.export_file, s.outcome, s.reason, count(*) AS rows
FROM ({{submit_run_exports}}) s JOIN run_exports e USING (export_row_id)
GROUP BY ALL

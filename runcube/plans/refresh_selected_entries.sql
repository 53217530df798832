-- Version metrics of the entries with the listed public ids (unknown ids
-- give nothing).
SELECT a.entity, a.registry, a.org, a.name, a.version, a.platform, a.execution_status, a.run_count, a.seconds_avg
FROM ({{aggregate_version_metrics}}) a
WHERE CASE WHEN a.entity = 'workflow' THEN '#workflow/' ELSE '' END || a.registry || '/' || a.org || '/' || a.name
      IN ('#workflow/github.com/helixworks/germline/short-variant-calling', '#workflow/github.com/no-such/entry')

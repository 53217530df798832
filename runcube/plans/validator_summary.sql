-- Per version, platform label and tool: the tool-version subtotal row gives
-- the totals and most recent version; the other rows become the sorted
-- version list (null name first).
WITH rates AS (SELECT * FROM ({{validation_rates}}) r)
SELECT t.entity, t.registry, t.org, t.name, t.version, t.platform, t.validator_tool, t.runs, t.passing_rate,
       t.latest_tool_version AS most_recent_version,
       coalesce((SELECT list({'name': v.validator_tool_version, 'runs': v.runs, 'passing_rate': v.passing_rate,
                              'is_valid': v.latest_is_valid, 'date_executed': v.latest_date,
                              'error_message': v.latest_error}
                             ORDER BY v.validator_tool_version ASC NULLS FIRST, v.runs, v.passing_rate)
                 FROM rates v
                 WHERE NOT v.is_subtotal_version AND v.entity = t.entity AND v.registry = t.registry
                   AND v.org = t.org AND v.name = t.name AND v.version = t.version
                   AND v.platform = t.platform AND v.validator_tool = t.validator_tool), []) AS versions
FROM rates t WHERE t.is_subtotal_version

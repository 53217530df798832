-- Validation runs and passing rate per entry (versions merged), tool and CUBE(platform, tool
-- version); the latest validation of each group is found by ranking the
-- group's rows (date string, platform, execution id; null dates last) and
-- joining the first back.
WITH vs AS (SELECT * FROM ({{entry_validation_set}}) s),
cells AS (
    SELECT entity, registry, org, name, validator_tool,
           CASE WHEN all_p THEN 'ALL' ELSE platform END AS platform,
           CASE WHEN all_v THEN 'ALL' ELSE validator_tool_version END AS validator_tool_version,
           all_p AS is_subtotal_platform, all_v AS is_subtotal_version,
           date_executed, platform AS raw_platform, execution_id, validator_tool_version AS raw_version,
           is_valid, error_message
    FROM vs, (SELECT unnest([false, true]) AS all_p), (SELECT unnest([false, true]) AS all_v)
),
ranked AS (
    SELECT *, row_number() OVER (
               PARTITION BY entity, registry, org, name, validator_tool, platform,
                            validator_tool_version, is_subtotal_platform, is_subtotal_version
               ORDER BY date_executed DESC NULLS LAST, raw_platform DESC, execution_id DESC NULLS LAST) AS rk
    FROM cells
),
totals AS (
    SELECT entity, registry, org, name, validator_tool, platform, validator_tool_version,
           is_subtotal_platform, is_subtotal_version, count(*) AS runs,
           100.0 * count(CASE WHEN is_valid THEN 1 END) / count(*) AS passing_rate
    FROM cells GROUP BY ALL
)
SELECT t.entity, t.registry, t.org, t.name, t.validator_tool, t.platform, t.validator_tool_version,
       t.is_subtotal_platform, t.is_subtotal_version, t.runs, t.passing_rate,
       r.date_executed AS latest_date, r.raw_version AS latest_tool_version, r.is_valid AS latest_is_valid,
       r.error_message AS latest_error
FROM totals t JOIN ranked r
  ON r.rk = 1 AND r.entity = t.entity AND r.registry = t.registry AND r.org = t.org AND r.name = t.name
 AND r.validator_tool = t.validator_tool
 AND r.platform = t.platform AND r.validator_tool_version IS NOT DISTINCT FROM t.validator_tool_version
 AND r.is_subtotal_platform = t.is_subtotal_platform AND r.is_subtotal_version = t.is_subtotal_version

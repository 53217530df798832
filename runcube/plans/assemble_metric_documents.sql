-- Platforms held by each version's metrics document: a platform label is in
-- it when it has run counts or validator subtotals; a version whose only
-- label is 'ALL' publishes nothing.
WITH runs AS (
    SELECT entity, registry, org, name, version, platform, list_sort(list(execution_status)) AS statuses
    FROM ({{status_counts}}) s GROUP BY ALL
),
vals AS (
    SELECT entity, registry, org, name, version, platform, list_sort(list(DISTINCT validator_tool)) AS validators
    FROM ({{validation_rates}}) v WHERE is_subtotal_version GROUP BY ALL
),
both_kinds AS (
    SELECT coalesce(r.entity, v.entity) AS entity, coalesce(r.registry, v.registry) AS registry,
           coalesce(r.org, v.org) AS org, coalesce(r.name, v.name) AS name,
           coalesce(r.version, v.version) AS version, coalesce(r.platform, v.platform) AS platform,
           r.platform IS NOT NULL AS has_runs, v.platform IS NOT NULL AS has_validations,
           coalesce(r.statuses, []) AS statuses, coalesce(v.validators, []) AS validators
    FROM runs r FULL OUTER JOIN vals v
      ON r.entity = v.entity AND r.registry = v.registry AND r.org = v.org AND r.name = v.name
     AND r.version = v.version AND r.platform = v.platform
)
SELECT * FROM both_kinds b
WHERE EXISTS (SELECT 1 FROM both_kinds o
              WHERE o.entity = b.entity AND o.registry = b.registry AND o.org = b.org AND o.name = b.name
                AND o.version = b.version AND o.platform <> 'ALL')

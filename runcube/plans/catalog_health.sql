-- Per published catalog row: its descriptor, runs, failing validators and
-- latest test run, each looked up in the query that reports it.
WITH runs AS (
    SELECT entity, registry, org, name, version, sum(CASE WHEN execution_status = 'ALL' THEN run_count END) AS n,
           sum(CASE WHEN execution_status = 'SUCCESSFUL' THEN run_count END) AS ok
    FROM ({{status_counts}}) s WHERE platform = 'ALL' GROUP BY ALL
),
failing AS (
    SELECT entity, registry, org, name, version, list_sort(list(DISTINCT validator_tool)) AS tools
    FROM ({{validation_rates}}) v
    WHERE is_subtotal_platform AND is_subtotal_version AND latest_is_valid IS NOT TRUE GROUP BY ALL
),
tests AS (
    SELECT *, row_number() OVER (PARTITION BY trs_id, version ORDER BY date_executed DESC NULLS LAST, run_id DESC) AS k,
           count(*) OVER (PARTITION BY trs_id, version) AS n
    FROM ({{run_timings}}) t
)
SELECT c.catalog_id, c.trs_id, c.version, d.error IS NULL AS has_descriptor,
       CAST(coalesce(r.n, 0) AS BIGINT) AS runs, CAST(coalesce(r.ok, 0) AS BIGINT) AS successful,
       coalesce(f.tools, []) AS failing_validators, coalesce(t.n, 0) AS test_runs,
       t.execution_status AS last_test_status, t.date_executed AS last_test_date
FROM workflow_catalog c JOIN ({{attach_descriptors}}) d ON d.catalog_id = c.catalog_id
LEFT JOIN runs r ON (r.entity, r.registry, r.org, r.name, r.version) = (c.entity, c.registry, c.org, c.name, c.version)
LEFT JOIN failing f ON (f.entity, f.registry, f.org, f.name, f.version) = (c.entity, c.registry, c.org, c.name, c.version)
LEFT JOIN tests t ON t.k = 1 AND t.trs_id = c.trs_id AND t.version = c.version
WHERE c.published

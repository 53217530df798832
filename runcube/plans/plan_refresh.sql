-- Versions to recompute after 2024-12-01T00:00Z: every version of an entry
-- with at least one version that received a submission since then.
WITH v AS (
    SELECT entity, registry, org, name, version, max(file_time) AS newest_file_time,
           bool_or(file_time >= TIMESTAMPTZ '2024-12-01 00:00:00+00') AS is_stale
    FROM submissions GROUP BY ALL
)
SELECT entity, registry, org, name, version, is_stale, newest_file_time FROM v
WHERE (entity, registry, org, name) IN (SELECT (entity, registry, org, name) FROM v WHERE is_stale)

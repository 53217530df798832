-- Bytes per backup path under 'backups/quay.io/', in bytes and GB, plus a
-- total row with a null path.
WITH p AS (
    SELECT x.path AS path, sum(x.docker_size + x.file_size) AS bytes
    FROM (SELECT unnest(versions) AS x FROM backup_manifest)
    WHERE starts_with(x.path, 'backups/quay.io/')
    GROUP BY x.path
)
SELECT path, CAST(bytes AS BIGINT) AS bytes, floor(bytes / 1e9 * 100 + 0.5) / 100 AS gb FROM p
UNION ALL
SELECT NULL, CAST(coalesce(sum(bytes), 0) AS BIGINT), floor(coalesce(sum(bytes), 0) / 1e9 * 100 + 0.5) / 100 FROM p

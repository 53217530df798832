-- Each backed-up tool version, last manifest element first, with its size in
-- GB (blank for 0), validity, path and the two latest run times.
WITH v AS (
    SELECT tool_name, generate_subscripts(versions, 1) AS i, len(versions) AS n, unnest(versions) AS x
    FROM backup_manifest
)
SELECT tool_name, CAST(n - i + 1 AS INTEGER) AS position, x.version AS version,
       CASE WHEN x.docker_size <> 0 THEN floor(x.docker_size / 1e9 * 100 + 0.5) / 100 END AS size_gb,
       x.valid AS valid, x.path AS path,
       coalesce(list_sort(list_filter(list_transform(x.times_of_execution, lambda s: coalesce(
                     try_strptime(s, '%Y-%m-%d %H:%M:%S'), try_strptime(s, '%d-%m-%Y %H:%M:%S'))),
                 lambda t: t IS NOT NULL))[-2:], []) AS recent_runs
FROM v

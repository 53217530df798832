-- Finished test runs as run records: wall clock as an ISO-8601 duration and
-- the utilization statistics as properties.
WITH t AS (SELECT * FROM ({{run_timings}}) x),
props AS (
    SELECT run_id, map_from_entries(list(kv)) AS m
    FROM (SELECT run_id, unnest([
                 {'k': metric || '_AVERAGE', 'v': average}, {'k': metric || '_MAX', 'v': max},
                 {'k': metric || '_MIN', 'v': min},
                 {'k': metric || '_NUMBER_OF_DATAPOINTS', 'v': CAST(points AS DOUBLE)}]) AS kv
          FROM ({{run_utilization}}) u)
    WHERE kv.v IS NOT NULL
    GROUP BY run_id
),
fmt AS (
    SELECT *, abs(wall_clock_ms) AS a, wall_clock_ms % 60000 AS rem FROM t
)
SELECT f.run_id, f.trs_id, f.version, f.execution_id, f.platform, f.execution_status,
       CASE WHEN f.wall_clock_ms IS NOT NULL THEN f.date_executed END AS date_executed,
       CASE WHEN f.wall_clock_ms IS NULL THEN NULL WHEN f.wall_clock_ms = 0 THEN 'PT0S'
            ELSE 'PT' || CASE WHEN f.wall_clock_ms // 3600000 <> 0 THEN CAST(f.wall_clock_ms // 3600000 AS VARCHAR) || 'H' ELSE '' END
                      || CASE WHEN (f.wall_clock_ms % 3600000) // 60000 <> 0 THEN CAST((f.wall_clock_ms % 3600000) // 60000 AS VARCHAR) || 'M' ELSE '' END
                      || CASE WHEN f.rem <> 0 THEN
                              CAST(f.rem // 1000 AS VARCHAR)
                              || CASE WHEN f.rem % 1000 <> 0 THEN '.' || rtrim(lpad(CAST(abs(f.rem % 1000) AS VARCHAR), 3, '0'), '0') ELSE '' END
                              || 'S' ELSE '' END END AS execution_time,
       p.m AS additional_properties
FROM fmt f LEFT JOIN props p USING (run_id)
LEFT JOIN run_logs l USING (run_id)

-- Every run metric per entry cube group. Entry-grain deduplication keys runs
-- by (entry, platform, execution id), which is version-grain deduplication
-- once every submission carries the same version, so the version-grain SQL
-- runs over submissions with a blank version and the version is dropped.
WITH submissions AS (SELECT * REPLACE ('' AS version) FROM submissions)
SELECT entity, registry, org, name, platform, execution_status, run_count,
       seconds_min, seconds_avg, seconds_max, seconds_n, cpu_min, cpu_avg, cpu_max, cpu_n,
       memory_gb_min, memory_gb_avg, memory_gb_max, memory_gb_n,
       cost_min, cost_avg, cost_max, cost_n,
       daily_counts, weekly_counts, monthly_counts, frequencies
FROM ({{aggregate_version_metrics}})

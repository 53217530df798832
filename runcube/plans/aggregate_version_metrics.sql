-- Every run metric per version cube group: counts and statistics, the three
-- dense series and the histogram, joined on the group key.
SELECT s.entity, s.registry, s.org, s.name, s.version, s.platform, s.execution_status, c.run_count,
       s.seconds_min, s.seconds_avg, s.seconds_max, s.seconds_n, s.cpu_min, s.cpu_avg, s.cpu_max, s.cpu_n,
       s.memory_gb_min, s.memory_gb_avg, s.memory_gb_max, s.memory_gb_n,
       s.cost_min, s.cost_avg, s.cost_max, s.cost_n,
       d.counts AS daily_counts, w.counts AS weekly_counts, m.counts AS monthly_counts, h.frequencies
FROM ({{measure_stats}}) s
JOIN ({{status_counts}}) c USING (entity, registry, org, name, version, platform, execution_status)
JOIN ({{daily_run_series}}) d USING (entity, registry, org, name, version, platform, execution_status)
JOIN ({{weekly_run_series}}) w USING (entity, registry, org, name, version, platform, execution_status)
JOIN ({{monthly_run_series}}) m USING (entity, registry, org, name, version, platform, execution_status)
JOIN ({{run_time_histogram}}) h USING (entity, registry, org, name, version, platform, execution_status)

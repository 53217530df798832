-- Measured CPU of test runs per version: mean of run averages, highest run
-- peak and runs averaging under 20 percent.
SELECT l.trs_id, l.version, count(*) AS runs, avg(u.average) AS avg_cpu, max(u.max) AS peak_cpu,
       count(CASE WHEN u.average < 20 THEN 1 END) AS low_runs
FROM ({{run_utilization}}) u JOIN run_logs l USING (run_id)
WHERE u.metric = 'CpuUtilized' AND u.points > 0
GROUP BY ALL

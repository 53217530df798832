-- Submission files, bytes and small files per entry and platform.
SELECT entity, registry, org, name, platform, count(*) AS files, CAST(sum(file_size) AS BIGINT) AS bytes,
       floor(sum(file_size) / 1e9 * 100 + 0.5) / 100 AS gb,
       count(CASE WHEN file_size < 1024 THEN 1 END) AS small_files, max(file_time) AS newest_file_time
FROM submissions GROUP BY ALL

-- Each saved result file with its scope and list lengths, or the first reason against it.
WITH parts AS (
    SELECT *, string_split(path, '/') AS l, ['entity', 'registry', 'org', 'name', 'version', 'platform'] AS names,
           CASE WHEN json_valid(content) THEN content END AS doc
    FROM result_files
),
named AS (
    SELECT *, len(list_filter(range(1, 7), lambda i: starts_with(coalesce(l[i], ''), names[i] || '='))) AS n_named,
           json_type(doc) AS kind,
           coalesce(json_type(doc) = 'OBJECT' AND (json_type(doc, '$.runExecutions') = 'ARRAY'
               OR json_type(doc, '$.taskExecutions') = 'ARRAY'
               OR json_type(doc, '$.validationExecutions') = 'ARRAY'), false) AS has_list
    FROM parts
),
levels AS (
    SELECT *, list_transform(range(1, 7), lambda i: replace(replace(
        CASE WHEN n_named = 6 THEN substr(l[i], len(names[i]) + 2) ELSE l[i] END, '%2F', '/'), '%25', '%')) AS v
    FROM named
),
checked AS (
    SELECT *, CASE WHEN kind IS NULL THEN 'bad_json' WHEN kind = 'ARRAY' THEN 'legacy' WHEN NOT has_list THEN 'no_lists'
                   WHEN len(l) <> 7 OR n_named NOT IN (0, 6) OR list_contains(v, '')
                        OR NOT regexp_full_match(l[7], '[0-9]+\.json') THEN 'bad_path' END AS reason
    FROM levels
)
SELECT result_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS outcome, reason,
       CASE WHEN reason IS NULL THEN v[1] END AS entity, CASE WHEN reason IS NULL THEN v[2] END AS registry,
       CASE WHEN reason IS NULL THEN v[3] END AS org, CASE WHEN reason IS NULL THEN v[4] END AS name,
       CASE WHEN reason IS NULL THEN v[5] END AS version, CASE WHEN reason IS NULL THEN v[6] END AS platform,
       CASE WHEN reason IS NULL THEN CAST(replace(l[7], '.json', '') AS BIGINT) END AS file_millis,
       CASE WHEN reason IS NULL THEN coalesce(json_array_length(doc, '$.runExecutions'), 0) END AS n_runs,
       CASE WHEN reason IS NULL THEN coalesce(json_array_length(doc, '$.taskExecutions'), 0) END AS n_task_sets,
       CASE WHEN reason IS NULL THEN coalesce(json_array_length(doc, '$.validationExecutions'), 0) END AS n_validations
FROM checked

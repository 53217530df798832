-- Catalog versions concerned by archived deliveries, and what the newest
-- delivery of their branch or tag does to them.
WITH e AS (
    SELECT object_key, last_modified, json_extract_string(content, '$.eventType') AS event_type,
           json_extract(content, '$.body') AS body
    FROM deliveries
    WHERE json_valid(content)
),
r AS (
    SELECT object_key, last_modified,
           'github.com/' || json_extract_string(body, '$.repository.full_name') AS repo_path,
           CASE WHEN event_type = 'release' THEN json_extract_string(body, '$.release.tag_name')
                ELSE regexp_replace(json_extract_string(body, '$.ref'), '^refs/(heads|tags)/', '') END AS version,
           CASE WHEN event_type = 'release' THEN 'tagged_release'
                WHEN json_extract_string(body, '$.deleted') = 'true' THEN 'branch_deletion'
                ELSE 'release' END AS action
    FROM e
    WHERE json_type(body) <> 'NULL'
      AND (event_type = 'release' OR (event_type = 'push' AND json_type(body, '$.deleted') = 'BOOLEAN'))
),
newest AS (
    SELECT repo_path, version, count(*) AS deliveries,
           last(action ORDER BY last_modified, object_key) AS last_action,
           last(object_key ORDER BY last_modified, object_key) AS last_key,
           max(last_modified) AS last_modified
    FROM r
    GROUP BY repo_path, version
)
SELECT c.catalog_id, c.trs_id, c.version, c.published, n.deliveries, n.last_action, n.last_key, n.last_modified,
       CASE WHEN n.last_action = 'branch_deletion' THEN 'remove' ELSE 'refresh' END AS effect
FROM workflow_catalog c
JOIN newest n ON c.repo_path = n.repo_path AND c.version = n.version

-- Route each archived webhook delivery by its event type, or give the reason
-- it cannot be routed.
WITH d AS (
    SELECT *, json_valid(content) AS ok FROM deliveries
),
f AS (
    SELECT *,
           CASE WHEN ok THEN json_extract_string(content, '$.eventType') END AS event_type,
           CASE WHEN ok THEN json_extract(content, '$.body') END AS body
    FROM d
),
r AS (
    SELECT *,
           CASE WHEN NOT ok THEN 'bad_json'
                WHEN event_type IS NULL OR body IS NULL OR json_type(body) = 'NULL' THEN 'missing_field'
                WHEN event_type = 'push' AND coalesce(json_type(body, '$.deleted'), '') <> 'BOOLEAN'
                THEN 'missing_deleted'
                WHEN event_type NOT IN ('installation_repositories', 'push', 'release') THEN 'unsupported_event'
           END AS reason
    FROM f
)
SELECT object_key, day, hour, delivery_id,
       CASE WHEN reason IS NULL THEN
            CASE event_type WHEN 'installation_repositories' THEN 'installation'
                            WHEN 'release' THEN 'tagged_release'
                            ELSE CASE WHEN CAST(json_extract(body, '$.deleted') AS BOOLEAN) THEN 'branch_deletion'
                                      ELSE 'release' END END END AS action,
       reason,
       CASE WHEN reason IS NULL THEN json_extract_string(body, '$.repository.full_name') END AS repository,
       CASE WHEN reason IS NULL THEN json_extract_string(body, '$.sender.login') END AS sender,
       CASE WHEN reason IS NULL THEN json_extract_string(body, '$.ref') END AS ref,
       CASE WHEN reason IS NULL THEN TRY_CAST(json_extract(body, '$.installation.id') AS BIGINT) END AS installation_id,
       CASE WHEN reason IS NULL THEN json_extract_string(body, '$.release.tag_name') END AS tag_name
FROM r

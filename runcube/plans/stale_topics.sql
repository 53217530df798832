-- Accepted topics whose saved descriptor checksum differs from the current
-- first checksum of the version's descriptor (null on either side differs).
WITH cur AS (
    SELECT trs_id, version, arg_min(checksum, catalog_id) AS checksum
    FROM ({{attach_descriptors}}) a WHERE error IS NULL GROUP BY ALL
)
SELECT r.response_id, r.trs_id, r.version, r.descriptor_checksum AS saved_checksum, c.checksum AS current_checksum
FROM topic_responses r JOIN ({{screen_topics}}) k USING (response_id)
JOIN cur c ON c.trs_id = r.trs_id AND c.version = r.version
WHERE k.outcome = 'accepted'
  AND (r.descriptor_checksum IS NULL OR c.checksum IS NULL OR r.descriptor_checksum <> c.checksum)

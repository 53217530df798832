-- Published catalog versions with no submission, and how many submissions
-- the entry has in other versions.
SELECT c.catalog_id, c.trs_id, c.version,
       (SELECT count(*) FROM submissions s WHERE s.entity = c.entity AND s.registry = c.registry
          AND s.org = c.org AND s.name = c.name) AS runs_in_other_versions
FROM workflow_catalog c
WHERE c.published AND NOT EXISTS (
    SELECT 1 FROM submissions s WHERE s.entity = c.entity AND s.registry = c.registry AND s.org = c.org
      AND s.name = c.name AND s.version = c.version)

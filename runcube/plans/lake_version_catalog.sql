-- Distinct versions in the submission lake with their platforms and public id.
SELECT entity, registry, org, name, version,
       CASE WHEN entity = 'workflow' THEN '#workflow/' ELSE '' END || registry || '/' || org || '/' || name AS trs_id,
       list_sort(list(DISTINCT platform)) AS platforms
FROM submissions GROUP BY entity, registry, org, name, version

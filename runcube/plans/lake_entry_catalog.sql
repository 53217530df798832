-- Distinct entries in the submission lake with their versions, platforms and public id.
SELECT entity, registry, org, name,
       CASE WHEN entity = 'workflow' THEN '#workflow/' ELSE '' END || registry || '/' || org || '/' || name AS trs_id,
       list_sort(list(DISTINCT version)) AS versions, list_sort(list(DISTINCT platform)) AS platforms
FROM submissions GROUP BY entity, registry, org, name

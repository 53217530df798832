-- The 100 entries with the most deduplicated runs (entry grain) and their
-- success share.
WITH e AS (
    SELECT entity, registry, org, name, count(execution_status) AS runs,
           count(CASE WHEN execution_status = 'SUCCESSFUL' THEN 1 END) AS successful
    FROM ({{entry_runs}}) r GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY runs DESC, entity, registry, org, name) AS INTEGER) AS rank,
       entity, registry, org, name, runs, successful, 100.0 * successful / runs AS success_pct
FROM e ORDER BY rank LIMIT 100

-- Done tickets still linked from open issues, newest first.
WITH links AS (
    SELECT regexp_extract(body, '(Issue Number: |friendlyId: )(RGY-\d+)', 2) AS ticket_key
    FROM issues WHERE state = 'open' AND NOT is_pull_request AND body IS NOT NULL
)
SELECT t.ticket_key, t.created, count(*) AS open_issues
FROM tickets t JOIN links l ON l.ticket_key = t.ticket_key
WHERE t.status = 'Done'
GROUP BY t.ticket_key, t.created
ORDER BY t.created DESC, t.ticket_key

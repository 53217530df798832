-- Open issues (not pull requests) linked to a ticket whose fix version in
-- the body disagrees with the issue's milestone.
WITH o AS (
    SELECT issue_number, milestone,
           nullif(regexp_extract(body, '(Issue Number: |friendlyId: )(RGY-\d+)', 2), '') AS ticket_key,
           CASE WHEN regexp_matches(body, 'Fix Versions:|fixVersions:')
                THEN regexp_extract(body, '(Fix Versions:|fixVersions:) *(Registry )?([^\r\n]*)', 3) END AS fix_version
    FROM issues WHERE state = 'open' AND NOT is_pull_request AND body IS NOT NULL
)
SELECT issue_number, ticket_key, fix_version, milestone FROM o
WHERE ticket_key IS NOT NULL
  AND CASE WHEN fix_version IS NULL THEN milestone IS NOT NULL
           WHEN milestone IS NULL THEN true
           WHEN fix_version = milestone THEN false
           WHEN (fix_version, milestone) IN (('Open-ended research tasks', 'Open ended research tasks'),
                                             ('Open ended research tasks', 'Open-ended research tasks')) THEN false
           ELSE true END

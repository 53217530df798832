-- Action per mismatched issue: set the ticket's fix version, set the issue's
-- milestone, or leave it to a person.
SELECT m.issue_number, m.ticket_key,
       CASE WHEN len(t.fix_versions) = 0 AND m.milestone IS NOT NULL THEN 'set_fix_version'
            WHEN len(t.fix_versions) = 1 AND m.milestone IS NULL
                 AND regexp_replace(t.fix_versions[1], '^Registry ', '') IN
                     (SELECT milestone FROM issues WHERE milestone IS NOT NULL) THEN 'set_milestone'
            ELSE 'manual' END AS action,
       CASE WHEN len(t.fix_versions) = 0 AND m.milestone IS NOT NULL THEN 'Registry ' || m.milestone
            WHEN len(t.fix_versions) = 1 AND m.milestone IS NULL
                 AND regexp_replace(t.fix_versions[1], '^Registry ', '') IN
                     (SELECT milestone FROM issues WHERE milestone IS NOT NULL)
            THEN regexp_replace(t.fix_versions[1], '^Registry ', '') END AS value
FROM ({{milestone_mismatches}}) m JOIN tickets t USING (ticket_key)

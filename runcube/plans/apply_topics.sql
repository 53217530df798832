-- Each entry's topic from its latest approval: the version's topic is its
-- newest accepted response; declined and undecided reviews never apply.
WITH s AS (
    SELECT f.response_id, f.trs_id, f.version, f.topic, r.created
    FROM ({{finalize_topics}}) f JOIN ({{screen_topics}}) k USING (response_id)
    JOIN topic_responses r USING (response_id)
    WHERE k.outcome = 'accepted'
),
topic AS (
    SELECT trs_id, version, arg_max(topic, (created, response_id)) AS topic FROM s GROUP BY ALL
),
approvals AS (
    SELECT r.trs_id, r.version, r.response_id, rv.reviewed_at, t.topic
    FROM (SELECT trs_id, version, response_id, unnest(reviews) AS rv FROM topic_responses) r
    JOIN topic t USING (trs_id, version)
    WHERE rv.approved
)
SELECT trs_id, arg_max(version, (reviewed_at, response_id)) AS version,
       arg_max(topic, (reviewed_at, response_id)) AS topic
FROM approvals GROUP BY trs_id

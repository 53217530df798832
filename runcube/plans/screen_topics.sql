-- Topics flagged when a whitespace token, stripped of ASCII punctuation and
-- lower-cased, equals a blocklist entry as written ('sex' exempt).
WITH words AS (
    -- Blocklist entries, compared as written.
    SELECT unnest(['darn', 'heck', 'bloodyhell', 'frak', 'Crud', 'drat!', 'gosh darn']) AS w
),
f AS (SELECT * FROM ({{finalize_topics}}) x),
toks AS (
    SELECT response_id, lower(regexp_replace(tok, '[!-/:-@\[-`{-~]', '', 'g')) AS tok
    FROM (SELECT response_id, unnest(regexp_split_to_array(topic, '[ \t\n\x0B\f\r]+')) AS tok FROM f)
),
hits AS (
    SELECT DISTINCT response_id FROM toks JOIN words ON toks.tok = words.w WHERE words.w <> 'sex'
)
SELECT f.response_id,
       CASE WHEN f.outcome = 'error' THEN 'error' WHEN h.response_id IS NOT NULL THEN 'filtered'
            ELSE 'accepted' END AS outcome,
       h.response_id IS NOT NULL AS flagged
FROM f LEFT JOIN hits h USING (response_id)

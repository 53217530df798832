-- Lines of each validation feed by parse outcome.
SELECT v.feed_name, count(*) AS lines,
       count(CASE WHEN p.outcome = 'header' THEN 1 END) AS headers,
       count(CASE WHEN p.outcome = 'accepted' THEN 1 END) AS accepted,
       count(CASE WHEN p.outcome = 'too_few_fields' THEN 1 END) AS too_few_fields,
       count(CASE WHEN p.outcome = 'not_boolean' THEN 1 END) AS not_boolean
FROM ({{parse_validation_feed}}) p JOIN validation_lines v USING (line_id)
GROUP BY v.feed_name

-- Responses, errors, tokens, cost and truncated prompts per model.
SELECT r.model, count(*) AS responses, count(CASE WHEN f.outcome = 'error' THEN 1 END) AS errors,
       CAST(coalesce(sum(r.prompt_tokens), 0) AS BIGINT) AS prompt_tokens,
       CAST(coalesce(sum(r.completion_tokens), 0) AS BIGINT) AS completion_tokens,
       coalesce(sum(f.cost), 0.0) AS cost, count(CASE WHEN r.is_truncated THEN 1 END) AS truncated
FROM ({{finalize_topics}}) f JOIN topic_responses r USING (response_id)
GROUP BY r.model

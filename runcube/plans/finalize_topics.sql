-- Topic text (one leading <summary> and one final </summary> removed) and
-- the price of each saved model response.
WITH prices(model, input_per_1k, output_per_1k) AS (
    -- Price per 1000 input and output tokens of each summarizing model.
    VALUES ('model-a-large', 0.003, 0.015), ('model-b-small', 0.00025, 0.00125), ('model-c-mini', 0.00015, 0.0006)
)
, s AS (
    SELECT *, CASE WHEN starts_with(response, '<summary>') THEN substr(response, 10) ELSE response END AS t0
    FROM topic_responses
)
SELECT r.response_id, r.trs_id, r.version,
       CASE WHEN r.response IS NULL THEN 'error' ELSE 'accepted' END AS outcome,
       CASE WHEN ends_with(r.t0, '</summary>') THEN substr(r.t0, 1, length(r.t0) - 10) ELSE r.t0 END AS topic,
       CASE WHEN r.response IS NOT NULL THEN
            r.prompt_tokens / 1000 * CAST(p.input_per_1k AS DOUBLE)
            + r.completion_tokens / 1000 * CAST(p.output_per_1k AS DOUBLE) END AS cost
FROM s r LEFT JOIN prices p USING (model)

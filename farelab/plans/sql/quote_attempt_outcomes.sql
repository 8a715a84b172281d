-- quote_attempt_outcomes: expected result of the job of the same name, over the raw tables.
WITH flagged AS (
    SELECT *, coalesce(CASE WHEN status = 200 AND body IS NOT NULL AND json_valid(body) THEN json_type(body) = 'OBJECT' AND ((provider = 'uber' AND json_type(body, '$.prices') = 'ARRAY') OR (provider = 'lyft' AND json_type(body, '$.cost_estimates') = 'ARRAY')) ELSE false END, false) AS usable FROM quote_responses
),
final_status AS (
    SELECT request_id, provider, status AS final_status FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id, provider
                                     ORDER BY attempt DESC, response_id ASC) AS r
        FROM quote_responses
    ) WHERE r = 1
)
SELECT o.request_id, o.provider, calls, last_attempt, f.final_status, answered, first_call_at, last_call_at
FROM (
    SELECT request_id, provider, count(*) AS calls, CAST(max(attempt) AS INTEGER) AS last_attempt,
           bool_or(usable) AS answered, min(requested_at) AS first_call_at, max(requested_at) AS last_call_at
    FROM flagged GROUP BY request_id, provider
) o JOIN final_status f USING (request_id, provider)

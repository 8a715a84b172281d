-- flatten_lyft_responses: expected result of the job of the same name, over the raw tables.
WITH flagged AS (
    SELECT *, coalesce(CASE WHEN status = 200 AND body IS NOT NULL AND json_valid(body) THEN json_type(body) = 'OBJECT' AND ((provider = 'uber' AND json_type(body, '$.prices') = 'ARRAY') OR (provider = 'lyft' AND json_type(body, '$.cost_estimates') = 'ARRAY')) ELSE false END, false) AS usable FROM quote_responses
),
answers AS (SELECT * FROM flagged WHERE usable AND provider = 'lyft'),
items AS (
    SELECT s.*, CAST(i AS INTEGER) AS item_index, json_extract(s.body, '$.cost_estimates[' || i || ']') AS item
    FROM answers s, range(CAST(json_array_length(s.body, '$.cost_estimates') AS BIGINT)) AS r(i)
)
SELECT response_id, request_id, item_index,
           json_extract_string(item, '$.ride_type') AS ridetype,
           json_extract_string(item, '$.display_name') AS displayname,
           json_extract_string(item, '$.currency') AS currency,
           try_cast(json_extract_string(item, '$.estimated_cost_cents_min') AS INTEGER) AS mincostcent,
           try_cast(json_extract_string(item, '$.estimated_cost_cents_max') AS INTEGER) AS maxcostcent,
           try_cast(json_extract_string(item, '$.estimated_duration_seconds') AS INTEGER) AS journeyduration,
           try_cast(json_extract_string(item, '$.estimated_distance_miles') AS FLOAT) AS distancemiles,
           json_extract_string(item, '$.primetime_confirmation_token') AS primetimeconfirmationtoken,
           json_extract_string(item, '$.primetime_percentage') AS primetimepercentage
FROM items

-- flatten_uber_responses: expected result of the job of the same name, over the raw tables.
WITH flagged AS (
    SELECT *, coalesce(CASE WHEN status = 200 AND body IS NOT NULL AND json_valid(body) THEN json_type(body) = 'OBJECT' AND ((provider = 'uber' AND json_type(body, '$.prices') = 'ARRAY') OR (provider = 'lyft' AND json_type(body, '$.cost_estimates') = 'ARRAY')) ELSE false END, false) AS usable FROM quote_responses
),
answers AS (SELECT * FROM flagged WHERE usable AND provider = 'uber'),
items AS (
    SELECT s.*, CAST(i AS INTEGER) AS item_index, json_extract(s.body, '$.prices[' || i || ']') AS item
    FROM answers s, range(CAST(json_array_length(s.body, '$.prices') AS BIGINT)) AS r(i)
)
SELECT response_id, request_id, item_index,
           json_extract_string(item, '$.localized_display_name') AS localizeddisplayname,
           try_cast(json_extract_string(item, '$.high_estimate') AS FLOAT) AS highestimate,
           try_cast(json_extract_string(item, '$.low_estimate') AS FLOAT) AS lowestimate,
           try_cast(json_extract_string(item, '$.minimum') AS FLOAT) AS minimumfare,
           coalesce(try_cast(json_extract_string(item, '$.duration') AS INTEGER), 0) AS duration,
           json_extract_string(item, '$.display_name') AS displayname,
           json_extract_string(item, '$.product_id') AS productid,
           try_cast(json_extract_string(item, '$.surge_multiplier') AS FLOAT) AS surge_multiplier,
           json_extract_string(item, '$.currency_code') AS currencycode,
           try_cast(json_extract_string(item, '$.distance') AS FLOAT) AS distance
FROM items

-- collect_lyft_quotes: expected result of the job of the same name, over the raw tables.
WITH requests AS (
    SELECT request_id, start_time, start_latitude, start_longitude, end_latitude, end_longitude,
           CASE WHEN start_time IS NULL THEN 'bad_time'
                WHEN start_latitude IS NULL OR start_longitude IS NULL
                  OR end_latitude IS NULL OR end_longitude IS NULL THEN 'missing_coordinate'
                ELSE 'ok' END AS status
    FROM (
        SELECT DISTINCT ON (request_id) request_id, coalesce(CASE WHEN regexp_full_match(trim(journey_start_time), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN try_cast(trim(journey_start_time) AS TIMESTAMP) END, CASE WHEN regexp_full_match(trim(journey_start_time), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})') THEN try_cast(regexp_extract(trim(journey_start_time), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})', 5) || '-' || lpad(CAST(list_position(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'], regexp_extract(trim(journey_start_time), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})', 2)) AS VARCHAR), 2, '0') || '-' || regexp_extract(trim(journey_start_time), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})', 3) || ' ' || regexp_extract(trim(journey_start_time), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})', 4) AS TIMESTAMP) END) AS start_time,
               start_latitude, start_longitude, end_latitude, end_longitude
        FROM trip_requests
    )
),
valid_requests AS (SELECT * FROM requests WHERE status = 'ok'),
flagged AS (
    SELECT *, coalesce(CASE WHEN status = 200 AND body IS NOT NULL AND json_valid(body) THEN json_type(body) = 'OBJECT' AND ((provider = 'uber' AND json_type(body, '$.prices') = 'ARRAY') OR (provider = 'lyft' AND json_type(body, '$.cost_estimates') = 'ARRAY')) ELSE false END, false) AS usable FROM quote_responses
),
chosen AS (
    SELECT request_id, provider, response_id, body, requested_at FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id, provider
                                     ORDER BY attempt DESC, response_id ASC) AS choice
        FROM flagged WHERE usable
    ) WHERE choice = 1
),
answers AS (SELECT v.request_id, v.start_time, c.requested_at, c.body FROM valid_requests v JOIN chosen c ON c.request_id = v.request_id AND c.provider = 'lyft'),
items AS (
    SELECT s.*, CAST(i AS INTEGER) AS item_index, json_extract(s.body, '$.cost_estimates[' || i || ']') AS item
    FROM answers s, range(CAST(json_array_length(s.body, '$.cost_estimates') AS BIGINT)) AS r(i)
)
SELECT request_id, item_index,
           json_extract_string(item, '$.ride_type') AS ridetype,
           json_extract_string(item, '$.display_name') AS displayname,
           json_extract_string(item, '$.currency') AS currency,
           try_cast(json_extract_string(item, '$.estimated_cost_cents_min') AS INTEGER) AS mincostcent,
           try_cast(json_extract_string(item, '$.estimated_cost_cents_max') AS INTEGER) AS maxcostcent,
           try_cast(json_extract_string(item, '$.estimated_duration_seconds') AS INTEGER) AS journeyduration,
           try_cast(json_extract_string(item, '$.estimated_distance_miles') AS FLOAT) AS distancemiles,
           json_extract_string(item, '$.primetime_confirmation_token') AS primetimeconfirmationtoken,
           json_extract_string(item, '$.primetime_percentage') AS primetimepercentage,
           CAST(requested_at AS DATE) + make_time(hour(start_time), minute(start_time), second(start_time)) AS currentdate
FROM items

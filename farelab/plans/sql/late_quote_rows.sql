-- late_quote_rows: expected result of the job of the same name, over the raw tables.
WITH landed AS (
    SELECT 'uber' AS provider, request_id, displayname, coalesce(CASE WHEN regexp_full_match(trim(currentdate), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN try_cast(trim(currentdate) AS TIMESTAMP) END, CASE WHEN regexp_full_match(trim(currentdate), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})') THEN try_cast(regexp_extract(trim(currentdate), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})', 5) || '-' || lpad(CAST(list_position(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'], regexp_extract(trim(currentdate), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})', 2)) AS VARCHAR), 2, '0') || '-' || regexp_extract(trim(currentdate), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})', 3) || ' ' || regexp_extract(trim(currentdate), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})', 4) AS TIMESTAMP) END) AS currentdate, src_file
    FROM uber_quotes
    UNION ALL
    SELECT 'lyft', request_id, displayname, coalesce(CASE WHEN regexp_full_match(trim(currentdate), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN try_cast(trim(currentdate) AS TIMESTAMP) END, CASE WHEN regexp_full_match(trim(currentdate), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})') THEN try_cast(regexp_extract(trim(currentdate), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})', 5) || '-' || lpad(CAST(list_position(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'], regexp_extract(trim(currentdate), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})', 2)) AS VARCHAR), 2, '0') || '-' || regexp_extract(trim(currentdate), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})', 3) || ' ' || regexp_extract(trim(currentdate), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})', 4) AS TIMESTAMP) END), src_file FROM lyft_quotes
)
SELECT provider, src_file, request_id, currentdate, file_date,
       CAST(date_diff('day', CAST(currentdate AS DATE), file_date) AS INTEGER) AS days_late
FROM (
    SELECT *, try_cast(nullif(regexp_extract(src_file, '^[^/]+/(\d{4}-\d{2}-\d{2})/', 1), '') AS DATE) AS file_date
    FROM landed
) WHERE CAST(currentdate AS DATE) < file_date

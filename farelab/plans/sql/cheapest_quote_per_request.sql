-- cheapest_quote_per_request: expected result of the job of the same name, over the raw tables.
WITH uber_distinct AS (SELECT DISTINCT request_id, localizeddisplayname, highestimate, lowestimate, minimumfare, duration, displayname, productid, surge_multiplier, currencycode, distance, currentdate, src_file FROM uber_quotes),
lyft_distinct AS (SELECT DISTINCT request_id, ridetype, displayname, currency, mincostcent, maxcostcent, journeyduration, distancemiles, primetimeconfirmationtoken, primetimepercentage, currentdate, src_file FROM lyft_quotes),
uber_scan AS (
    SELECT request_id, localizeddisplayname, highestimate, lowestimate, minimumfare, duration, displayname,
           productid, surge_multiplier, currencycode, distance, t AS currentdate, src_file,
           CAST(hour(t) AS INTEGER) AS hour, CAST(minute(t) AS INTEGER) AS minute,
           CAST(second(t) AS INTEGER) AS second,
           (CAST(lowestimate AS DOUBLE) + CAST(highestimate AS DOUBLE)) / 2 AS cost
    FROM (SELECT *, coalesce(CASE WHEN regexp_full_match(trim(currentdate), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN try_cast(trim(currentdate) AS TIMESTAMP) END, CASE WHEN regexp_full_match(trim(currentdate), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})') THEN try_cast(regexp_extract(trim(currentdate), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})', 5) || '-' || lpad(CAST(list_position(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'], regexp_extract(trim(currentdate), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})', 2)) AS VARCHAR), 2, '0') || '-' || regexp_extract(trim(currentdate), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})', 3) || ' ' || regexp_extract(trim(currentdate), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})', 4) AS TIMESTAMP) END) AS t FROM uber_distinct)
),
lyft_scan AS (
    SELECT request_id, ridetype, displayname, currency, mincostcent, maxcostcent, journeyduration,
           distancemiles, primetimeconfirmationtoken, primetimepercentage, t AS currentdate, src_file,
           CAST(hour(t) AS INTEGER) AS hour, CAST(minute(t) AS INTEGER) AS minute,
           CAST(second(t) AS INTEGER) AS second,
           CASE WHEN regexp_extract(primetimepercentage, '^[0-9]+', 0) <> ''
                THEN try_cast(regexp_extract(primetimepercentage, '^[0-9]+', 0) AS INTEGER) END AS primetime,
           (CAST(mincostcent AS DOUBLE) + CAST(maxcostcent AS DOUBLE)) / 200 AS cost
    FROM (SELECT *, coalesce(CASE WHEN regexp_full_match(trim(currentdate), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN try_cast(trim(currentdate) AS TIMESTAMP) END, CASE WHEN regexp_full_match(trim(currentdate), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})') THEN try_cast(regexp_extract(trim(currentdate), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})', 5) || '-' || lpad(CAST(list_position(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'], regexp_extract(trim(currentdate), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})', 2)) AS VARCHAR), 2, '0') || '-' || regexp_extract(trim(currentdate), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})', 3) || ' ' || regexp_extract(trim(currentdate), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})', 4) AS TIMESTAMP) END) AS t FROM lyft_distinct)
),
offers AS (
    SELECT 'uber' AS provider, request_id, displayname AS product, cost,
           CAST(distance AS DOUBLE) AS distance, currentdate, surge_multiplier > 1 AS surged
    FROM uber_scan
    UNION ALL
    SELECT 'lyft', request_id, displayname, cost, CAST(distancemiles AS DOUBLE), currentdate, primetime > 0
    FROM lyft_scan
)
SELECT request_id, provider, product, cost, offers FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY cost, provider, product) AS r,
           count(*) OVER (PARTITION BY request_id) AS offers
    FROM offers WHERE request_id IS NOT NULL AND cost IS NOT NULL
) WHERE r = 1

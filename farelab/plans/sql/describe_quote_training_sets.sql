-- describe_quote_training_sets: expected result of the job of the same name, over the raw tables.
WITH uber_scan AS (
    SELECT request_id, localizeddisplayname, highestimate, lowestimate, minimumfare, duration, displayname,
           productid, surge_multiplier, currencycode, distance, t AS currentdate, src_file,
           CAST(hour(t) AS INTEGER) AS hour, CAST(minute(t) AS INTEGER) AS minute,
           CAST(second(t) AS INTEGER) AS second,
           (CAST(lowestimate AS DOUBLE) + CAST(highestimate AS DOUBLE)) / 2 AS cost
    FROM (SELECT *, coalesce(CASE WHEN regexp_full_match(trim(currentdate), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN try_cast(trim(currentdate) AS TIMESTAMP) END, CASE WHEN regexp_full_match(trim(currentdate), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})') THEN try_cast(regexp_extract(trim(currentdate), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})', 5) || '-' || lpad(CAST(list_position(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'], regexp_extract(trim(currentdate), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})', 2)) AS VARCHAR), 2, '0') || '-' || regexp_extract(trim(currentdate), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})', 3) || ' ' || regexp_extract(trim(currentdate), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})', 4) AS TIMESTAMP) END) AS t FROM uber_quotes)
),
uber_training AS (
    SELECT request_id, duration, displayname AS name, surge_multiplier, distance, hour, minute, second, cost
    FROM uber_scan
    WHERE (displayname = 'UberBLACK' OR (displayname = 'uberX' AND lowestimate > 0 AND highestimate > 0))
      AND duration IS NOT NULL AND displayname IS NOT NULL
      AND surge_multiplier IS NOT NULL AND NOT isnan(surge_multiplier)
      AND distance IS NOT NULL AND NOT isnan(distance)
      AND hour IS NOT NULL AND minute IS NOT NULL AND second IS NOT NULL
      AND cost IS NOT NULL AND NOT isnan(cost)
),
lyft_scan AS (
    SELECT request_id, ridetype, displayname, currency, mincostcent, maxcostcent, journeyduration,
           distancemiles, primetimeconfirmationtoken, primetimepercentage, t AS currentdate, src_file,
           CAST(hour(t) AS INTEGER) AS hour, CAST(minute(t) AS INTEGER) AS minute,
           CAST(second(t) AS INTEGER) AS second,
           CASE WHEN regexp_extract(primetimepercentage, '^[0-9]+', 0) <> ''
                THEN try_cast(regexp_extract(primetimepercentage, '^[0-9]+', 0) AS INTEGER) END AS primetime,
           (CAST(mincostcent AS DOUBLE) + CAST(maxcostcent AS DOUBLE)) / 200 AS cost
    FROM (SELECT *, coalesce(CASE WHEN regexp_full_match(trim(currentdate), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN try_cast(trim(currentdate) AS TIMESTAMP) END, CASE WHEN regexp_full_match(trim(currentdate), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})') THEN try_cast(regexp_extract(trim(currentdate), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})', 5) || '-' || lpad(CAST(list_position(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'], regexp_extract(trim(currentdate), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})', 2)) AS VARCHAR), 2, '0') || '-' || regexp_extract(trim(currentdate), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})', 3) || ' ' || regexp_extract(trim(currentdate), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})', 4) AS TIMESTAMP) END) AS t FROM lyft_quotes)
),
lyft_training AS (
    SELECT request_id, displayname AS name, journeyduration AS duration, distancemiles AS distance,
           primetime, hour, minute, cost
    FROM lyft_scan
    WHERE displayname IS NOT NULL AND journeyduration IS NOT NULL
      AND distancemiles IS NOT NULL AND NOT isnan(distancemiles)
      AND primetime IS NOT NULL AND hour IS NOT NULL AND minute IS NOT NULL
      AND cost IS NOT NULL AND NOT isnan(cost)
)
SELECT 'uber' AS model, 'duration' AS column_name, count(duration) AS n, avg(CAST(duration AS DOUBLE)) AS mean, stddev_samp(CAST(duration AS DOUBLE)) AS stddev, CAST(min(duration) AS DOUBLE) AS min_value, CAST(max(duration) AS DOUBLE) AS max_value FROM uber_training
UNION ALL
SELECT 'uber' AS model, 'surge_multiplier' AS column_name, count(surge_multiplier) AS n, avg(CAST(surge_multiplier AS DOUBLE)) AS mean, stddev_samp(CAST(surge_multiplier AS DOUBLE)) AS stddev, CAST(min(surge_multiplier) AS DOUBLE) AS min_value, CAST(max(surge_multiplier) AS DOUBLE) AS max_value FROM uber_training
UNION ALL
SELECT 'uber' AS model, 'distance' AS column_name, count(distance) AS n, avg(CAST(distance AS DOUBLE)) AS mean, stddev_samp(CAST(distance AS DOUBLE)) AS stddev, CAST(min(distance) AS DOUBLE) AS min_value, CAST(max(distance) AS DOUBLE) AS max_value FROM uber_training
UNION ALL
SELECT 'uber' AS model, 'hour' AS column_name, count(hour) AS n, avg(CAST(hour AS DOUBLE)) AS mean, stddev_samp(CAST(hour AS DOUBLE)) AS stddev, CAST(min(hour) AS DOUBLE) AS min_value, CAST(max(hour) AS DOUBLE) AS max_value FROM uber_training
UNION ALL
SELECT 'uber' AS model, 'minute' AS column_name, count(minute) AS n, avg(CAST(minute AS DOUBLE)) AS mean, stddev_samp(CAST(minute AS DOUBLE)) AS stddev, CAST(min(minute) AS DOUBLE) AS min_value, CAST(max(minute) AS DOUBLE) AS max_value FROM uber_training
UNION ALL
SELECT 'uber' AS model, 'second' AS column_name, count(second) AS n, avg(CAST(second AS DOUBLE)) AS mean, stddev_samp(CAST(second AS DOUBLE)) AS stddev, CAST(min(second) AS DOUBLE) AS min_value, CAST(max(second) AS DOUBLE) AS max_value FROM uber_training
UNION ALL
SELECT 'uber' AS model, 'cost' AS column_name, count(cost) AS n, avg(CAST(cost AS DOUBLE)) AS mean, stddev_samp(CAST(cost AS DOUBLE)) AS stddev, CAST(min(cost) AS DOUBLE) AS min_value, CAST(max(cost) AS DOUBLE) AS max_value FROM uber_training
UNION ALL
SELECT 'lyft' AS model, 'duration' AS column_name, count(duration) AS n, avg(CAST(duration AS DOUBLE)) AS mean, stddev_samp(CAST(duration AS DOUBLE)) AS stddev, CAST(min(duration) AS DOUBLE) AS min_value, CAST(max(duration) AS DOUBLE) AS max_value FROM lyft_training
UNION ALL
SELECT 'lyft' AS model, 'distance' AS column_name, count(distance) AS n, avg(CAST(distance AS DOUBLE)) AS mean, stddev_samp(CAST(distance AS DOUBLE)) AS stddev, CAST(min(distance) AS DOUBLE) AS min_value, CAST(max(distance) AS DOUBLE) AS max_value FROM lyft_training
UNION ALL
SELECT 'lyft' AS model, 'primetime' AS column_name, count(primetime) AS n, avg(CAST(primetime AS DOUBLE)) AS mean, stddev_samp(CAST(primetime AS DOUBLE)) AS stddev, CAST(min(primetime) AS DOUBLE) AS min_value, CAST(max(primetime) AS DOUBLE) AS max_value FROM lyft_training
UNION ALL
SELECT 'lyft' AS model, 'hour' AS column_name, count(hour) AS n, avg(CAST(hour AS DOUBLE)) AS mean, stddev_samp(CAST(hour AS DOUBLE)) AS stddev, CAST(min(hour) AS DOUBLE) AS min_value, CAST(max(hour) AS DOUBLE) AS max_value FROM lyft_training
UNION ALL
SELECT 'lyft' AS model, 'minute' AS column_name, count(minute) AS n, avg(CAST(minute AS DOUBLE)) AS mean, stddev_samp(CAST(minute AS DOUBLE)) AS stddev, CAST(min(minute) AS DOUBLE) AS min_value, CAST(max(minute) AS DOUBLE) AS max_value FROM lyft_training
UNION ALL
SELECT 'lyft' AS model, 'cost' AS column_name, count(cost) AS n, avg(CAST(cost AS DOUBLE)) AS mean, stddev_samp(CAST(cost AS DOUBLE)) AS stddev, CAST(min(cost) AS DOUBLE) AS min_value, CAST(max(cost) AS DOUBLE) AS max_value FROM lyft_training

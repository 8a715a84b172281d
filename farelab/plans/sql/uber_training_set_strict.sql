-- uber_training_set_strict: expected result of the job of the same name, over the raw tables.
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
    WHERE (displayname IN ('UberBLACK', 'uberX') AND lowestimate > 0 AND highestimate > 0)
      AND duration IS NOT NULL AND displayname IS NOT NULL
      AND surge_multiplier IS NOT NULL AND NOT isnan(surge_multiplier)
      AND distance IS NOT NULL AND NOT isnan(distance)
      AND hour IS NOT NULL AND minute IS NOT NULL AND second IS NOT NULL
      AND cost IS NOT NULL AND NOT isnan(cost)
)
SELECT * FROM uber_training

-- index_categories: expected result of the job of the same name, over the raw tables.
WITH curated AS (
    SELECT trip_id, VendorID AS vendorid,
           CASE WHEN regexp_full_match(trim(tpep_pickup_datetime), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN try_cast(trim(tpep_pickup_datetime) AS TIMESTAMP) END AS journey_start_time,
           CASE WHEN regexp_full_match(trim(tpep_dropoff_datetime), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN try_cast(trim(tpep_dropoff_datetime) AS TIMESTAMP) END AS journey_end_time,
           passenger_count, trip_distance, pickup_longitude AS start_longitude,
           pickup_latitude AS start_latitude, RateCodeID AS ratecodeid, store_and_fwd_flag,
           dropoff_longitude AS end_longitude, dropoff_latitude AS end_latitude, payment_type,
           fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount
    FROM taxi_trips
),
sample AS (
    SELECT trip_id, vendorid, journey_start_time, journey_end_time, passenger_count, trip_distance, start_longitude, start_latitude, ratecodeid, store_and_fwd_flag, end_longitude, end_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount FROM (
        SELECT *, row_number() OVER (PARTITION BY date_trunc('hour', journey_start_time)
                                     ORDER BY journey_start_time, trip_id) AS place
        FROM curated
        WHERE journey_start_time BETWEEN TIMESTAMP '2015-01-01 00:00:00' AND TIMESTAMP '2015-01-02 00:00:00'
    ) WHERE place <= 499
),
training AS (
    SELECT trip_id, trip_distance, duration, store_and_fwd_flag, ratecodeid,
           start_hour, start_minute, start_second, fare_amount
    FROM (
        SELECT trip_id, journey_start_time, trip_distance,
               CAST(date_sub('second', journey_start_time, journey_end_time) AS DOUBLE) AS duration,
               store_and_fwd_flag, CAST(ratecodeid AS INTEGER) AS ratecodeid,
               CAST(hour(journey_start_time) AS INTEGER) AS start_hour,
               CAST(minute(journey_start_time) AS INTEGER) AS start_minute,
               CAST(second(journey_start_time) AS INTEGER) AS start_second,
               fare_amount
        FROM sample WHERE start_latitude <> 0 AND trip_distance > 0 AND trip_distance < 200 AND journey_end_time > journey_start_time AND fare_amount > 1
        ORDER BY journey_start_time, trip_id
        LIMIT 12000
    )
    WHERE trip_distance IS NOT NULL AND NOT isnan(trip_distance)
      AND duration IS NOT NULL AND NOT isnan(duration)
      AND store_and_fwd_flag IS NOT NULL AND ratecodeid IS NOT NULL
      AND start_hour IS NOT NULL AND start_minute IS NOT NULL AND start_second IS NOT NULL
      AND fare_amount IS NOT NULL AND NOT isnan(fare_amount)
),
uber_scan AS (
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
SELECT model, column_name, value, n,
       CAST(row_number() OVER (PARTITION BY model, column_name ORDER BY n DESC, value) - 1 AS INTEGER) AS idx
FROM (
    SELECT 'taxi' AS model, 'store_and_fwd_flag' AS column_name, store_and_fwd_flag AS value, count(*) AS n
    FROM training GROUP BY 3
    UNION ALL
    SELECT 'taxi', 'ratecodeid', CAST(ratecodeid AS VARCHAR), count(*) FROM training GROUP BY 3
    UNION ALL
    SELECT 'uber', 'name', name, count(*) FROM uber_training GROUP BY 3
    UNION ALL
    SELECT 'lyft', 'name', name, count(*) FROM lyft_training GROUP BY 3
)

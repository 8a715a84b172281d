-- describe_taxi_training_set: expected result of the job of the same name, over the raw tables.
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
)
SELECT 'trip_distance' AS column_name, count(trip_distance) AS n, avg(CAST(trip_distance AS DOUBLE)) AS mean, stddev_samp(CAST(trip_distance AS DOUBLE)) AS stddev, CAST(min(trip_distance) AS DOUBLE) AS min_value, CAST(max(trip_distance) AS DOUBLE) AS max_value FROM training
UNION ALL
SELECT 'duration' AS column_name, count(duration) AS n, avg(CAST(duration AS DOUBLE)) AS mean, stddev_samp(CAST(duration AS DOUBLE)) AS stddev, CAST(min(duration) AS DOUBLE) AS min_value, CAST(max(duration) AS DOUBLE) AS max_value FROM training
UNION ALL
SELECT 'ratecodeid' AS column_name, count(ratecodeid) AS n, avg(CAST(ratecodeid AS DOUBLE)) AS mean, stddev_samp(CAST(ratecodeid AS DOUBLE)) AS stddev, CAST(min(ratecodeid) AS DOUBLE) AS min_value, CAST(max(ratecodeid) AS DOUBLE) AS max_value FROM training
UNION ALL
SELECT 'start_hour' AS column_name, count(start_hour) AS n, avg(CAST(start_hour AS DOUBLE)) AS mean, stddev_samp(CAST(start_hour AS DOUBLE)) AS stddev, CAST(min(start_hour) AS DOUBLE) AS min_value, CAST(max(start_hour) AS DOUBLE) AS max_value FROM training
UNION ALL
SELECT 'start_minute' AS column_name, count(start_minute) AS n, avg(CAST(start_minute AS DOUBLE)) AS mean, stddev_samp(CAST(start_minute AS DOUBLE)) AS stddev, CAST(min(start_minute) AS DOUBLE) AS min_value, CAST(max(start_minute) AS DOUBLE) AS max_value FROM training
UNION ALL
SELECT 'start_second' AS column_name, count(start_second) AS n, avg(CAST(start_second AS DOUBLE)) AS mean, stddev_samp(CAST(start_second AS DOUBLE)) AS stddev, CAST(min(start_second) AS DOUBLE) AS min_value, CAST(max(start_second) AS DOUBLE) AS max_value FROM training
UNION ALL
SELECT 'fare_amount' AS column_name, count(fare_amount) AS n, avg(CAST(fare_amount AS DOUBLE)) AS mean, stddev_samp(CAST(fare_amount AS DOUBLE)) AS stddev, CAST(min(fare_amount) AS DOUBLE) AS min_value, CAST(max(fare_amount) AS DOUBLE) AS max_value FROM training

-- assemble_taxi_features: expected result of the job of the same name, over the raw tables.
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
idx AS (
    SELECT column_name, value, idx, count(*) OVER (PARTITION BY column_name) AS k FROM (
        SELECT 'store_and_fwd_flag' AS column_name, value, n,
               row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) - 1 AS idx
        FROM (SELECT 'store_and_fwd_flag' AS column_name, store_and_fwd_flag AS value, count(*) AS n FROM training GROUP BY 2)
        UNION ALL
        SELECT 'ratecodeid', value, n, row_number() OVER (ORDER BY n DESC, value) - 1
        FROM (SELECT CAST(ratecodeid AS VARCHAR) AS value, count(*) AS n FROM training GROUP BY 1)
    )
)
SELECT t.trip_id,
       list_concat(
           [t.trip_distance, t.duration, CAST(t.start_hour AS DOUBLE), CAST(t.start_minute AS DOUBLE),
            CAST(t.start_second AS DOUBLE)],
           list_transform(range(f.k - 1), lambda i: CASE WHEN i = f.idx THEN 1.0 ELSE 0.0 END)::DOUBLE[],
           list_transform(range(r.k - 1), lambda i: CASE WHEN i = r.idx THEN 1.0 ELSE 0.0 END)::DOUBLE[]
       ) AS features,
       t.fare_amount AS label
FROM training t
JOIN idx f ON f.column_name = 'store_and_fwd_flag' AND f.value = t.store_and_fwd_flag
JOIN idx r ON r.column_name = 'ratecodeid' AND r.value = CAST(t.ratecodeid AS VARCHAR)

-- curate_hourly_trip_sample: expected result of the job of the same name, over the raw tables.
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
)
SELECT trip_id, vendorid, journey_start_time, journey_end_time, passenger_count, trip_distance, start_longitude, start_latitude, ratecodeid, store_and_fwd_flag, end_longitude, end_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount FROM sample

-- hourly_fare_profile: expected result of the job of the same name, over the raw tables.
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
valid AS (
    SELECT * FROM curated WHERE start_latitude <> 0 AND trip_distance > 0 AND trip_distance < 200 AND journey_end_time > journey_start_time AND fare_amount > 1
),
valid_one AS (
    SELECT DISTINCT ON (trip_id) * FROM valid
)
SELECT CAST(hour(journey_start_time) AS INTEGER) AS hour, count(*) AS trips,
       avg(fare_amount) AS mean_fare, avg(trip_distance) AS mean_distance,
       sum(fare_amount) / sum(trip_distance) AS fare_per_mile
FROM valid_one GROUP BY 1

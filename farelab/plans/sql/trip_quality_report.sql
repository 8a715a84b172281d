-- trip_quality_report: expected result of the job of the same name, over the raw tables.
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
totals AS (SELECT count(*) FILTER (WHERE journey_start_time IS NULL) AS pickup_unparsable,
       count(*) FILTER (WHERE journey_end_time IS NULL) AS dropoff_unparsable,
       count(*) FILTER (WHERE journey_end_time <= journey_start_time) AS dropoff_not_after_pickup,
       count(*) FILTER (WHERE trip_distance IS NULL OR isnan(trip_distance) OR trip_distance <= 0 OR trip_distance >= 200) AS distance_out_of_range,
       count(*) FILTER (WHERE start_latitude IS NULL OR start_latitude = 0) AS zero_start_latitude,
       count(*) FILTER (WHERE fare_amount IS NULL OR fare_amount <= 1) AS fare_not_above_1,
       count(*) FILTER (WHERE journey_start_time IS NOT NULL AND NOT (journey_start_time >= TIMESTAMP '2015-01-01 00:00:00' AND journey_start_time < TIMESTAMP '2015-02-01 00:00:00')) AS outside_month,
       count(*) - count(DISTINCT trip_id) AS repeated_copy,
       count(*) FILTER (WHERE start_latitude <> 0 AND trip_distance > 0 AND trip_distance < 200 AND journey_end_time > journey_start_time AND fare_amount > 1) AS valid FROM curated)
SELECT 'pickup_unparsable' AS rule, CAST(pickup_unparsable AS BIGINT) AS rows FROM totals
UNION ALL
SELECT 'dropoff_unparsable' AS rule, CAST(dropoff_unparsable AS BIGINT) AS rows FROM totals
UNION ALL
SELECT 'dropoff_not_after_pickup' AS rule, CAST(dropoff_not_after_pickup AS BIGINT) AS rows FROM totals
UNION ALL
SELECT 'distance_out_of_range' AS rule, CAST(distance_out_of_range AS BIGINT) AS rows FROM totals
UNION ALL
SELECT 'zero_start_latitude' AS rule, CAST(zero_start_latitude AS BIGINT) AS rows FROM totals
UNION ALL
SELECT 'fare_not_above_1' AS rule, CAST(fare_not_above_1 AS BIGINT) AS rows FROM totals
UNION ALL
SELECT 'outside_month' AS rule, CAST(outside_month AS BIGINT) AS rows FROM totals
UNION ALL
SELECT 'repeated_copy' AS rule, CAST(repeated_copy AS BIGINT) AS rows FROM totals
UNION ALL
SELECT 'valid' AS rule, CAST(valid AS BIGINT) AS rows FROM totals

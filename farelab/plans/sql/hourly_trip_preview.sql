-- hourly_trip_preview: expected result of the job of the same name, over the raw tables.
WITH parsed AS (
    SELECT trip_id, VendorID AS vendorid, tpep_pickup_datetime, CASE WHEN regexp_full_match(trim(tpep_pickup_datetime), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN try_cast(trim(tpep_pickup_datetime) AS TIMESTAMP) END AS t
    FROM taxi_trips
)
SELECT pickup_hour, place, trip_id, vendorid, tpep_pickup_datetime FROM (
    SELECT date_trunc('hour', t) AS pickup_hour,
           CAST(row_number() OVER (PARTITION BY date_trunc('hour', t)
                                   ORDER BY t NULLS FIRST, trip_id, tpep_pickup_datetime NULLS FIRST) AS INTEGER) AS place,
           trip_id, vendorid, tpep_pickup_datetime
    FROM parsed
) WHERE place <= 9

-- stream_hourly_trip_counts: expected result of the job of the same name, over the raw tables.
SELECT pickup_hour, count(*) AS rows, count(DISTINCT trip_id) AS trips
FROM (SELECT date_trunc('hour', CASE WHEN regexp_full_match(trim(tpep_pickup_datetime), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN try_cast(trim(tpep_pickup_datetime) AS TIMESTAMP) END) AS pickup_hour, trip_id FROM taxi_trips)
WHERE pickup_hour IS NOT NULL
GROUP BY pickup_hour

-- route_price_comparison: expected result of the job of the same name, over the raw tables.
WITH valid_trips AS (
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
    )
    SELECT trip_id, vendorid, journey_start_time, journey_end_time, passenger_count, trip_distance, start_longitude, start_latitude, ratecodeid, store_and_fwd_flag, end_longitude, end_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount FROM valid
),
scanned_uber AS (
    WITH uber_scan AS (
        SELECT request_id, localizeddisplayname, highestimate, lowestimate, minimumfare, duration, displayname,
               productid, surge_multiplier, currencycode, distance, t AS currentdate, src_file,
               CAST(hour(t) AS INTEGER) AS hour, CAST(minute(t) AS INTEGER) AS minute,
               CAST(second(t) AS INTEGER) AS second,
               (CAST(lowestimate AS DOUBLE) + CAST(highestimate AS DOUBLE)) / 2 AS cost
        FROM (SELECT *, coalesce(CASE WHEN regexp_full_match(trim(currentdate), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN try_cast(trim(currentdate) AS TIMESTAMP) END, CASE WHEN regexp_full_match(trim(currentdate), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})') THEN try_cast(regexp_extract(trim(currentdate), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})', 5) || '-' || lpad(CAST(list_position(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'], regexp_extract(trim(currentdate), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})', 2)) AS VARCHAR), 2, '0') || '-' || regexp_extract(trim(currentdate), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})', 3) || ' ' || regexp_extract(trim(currentdate), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})', 4) AS TIMESTAMP) END) AS t FROM uber_quotes)
    )
    SELECT * FROM uber_scan
),
scanned_lyft AS (
    WITH lyft_scan AS (
        SELECT request_id, ridetype, displayname, currency, mincostcent, maxcostcent, journeyduration,
               distancemiles, primetimeconfirmationtoken, primetimepercentage, t AS currentdate, src_file,
               CAST(hour(t) AS INTEGER) AS hour, CAST(minute(t) AS INTEGER) AS minute,
               CAST(second(t) AS INTEGER) AS second,
               CASE WHEN regexp_extract(primetimepercentage, '^[0-9]+', 0) <> ''
                    THEN try_cast(regexp_extract(primetimepercentage, '^[0-9]+', 0) AS INTEGER) END AS primetime,
               (CAST(mincostcent AS DOUBLE) + CAST(maxcostcent AS DOUBLE)) / 200 AS cost
        FROM (SELECT *, coalesce(CASE WHEN regexp_full_match(trim(currentdate), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN try_cast(trim(currentdate) AS TIMESTAMP) END, CASE WHEN regexp_full_match(trim(currentdate), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})') THEN try_cast(regexp_extract(trim(currentdate), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})', 5) || '-' || lpad(CAST(list_position(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'], regexp_extract(trim(currentdate), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})', 2)) AS VARCHAR), 2, '0') || '-' || regexp_extract(trim(currentdate), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})', 3) || ' ' || regexp_extract(trim(currentdate), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})', 4) AS TIMESTAMP) END) AS t FROM lyft_quotes)
    )
    SELECT * FROM lyft_scan
),
parsed_requests AS (
    WITH requests AS (
        SELECT request_id, start_time, start_latitude, start_longitude, end_latitude, end_longitude,
               CASE WHEN start_time IS NULL THEN 'bad_time'
                    WHEN start_latitude IS NULL OR start_longitude IS NULL
                      OR end_latitude IS NULL OR end_longitude IS NULL THEN 'missing_coordinate'
                    ELSE 'ok' END AS status
        FROM (
            SELECT DISTINCT ON (request_id) request_id, coalesce(CASE WHEN regexp_full_match(trim(journey_start_time), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN try_cast(trim(journey_start_time) AS TIMESTAMP) END, CASE WHEN regexp_full_match(trim(journey_start_time), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})') THEN try_cast(regexp_extract(trim(journey_start_time), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})', 5) || '-' || lpad(CAST(list_position(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'], regexp_extract(trim(journey_start_time), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})', 2)) AS VARCHAR), 2, '0') || '-' || regexp_extract(trim(journey_start_time), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})', 3) || ' ' || regexp_extract(trim(journey_start_time), '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) (\d{2}:\d{2}:\d{2}) \S+ (\d{4})', 4) AS TIMESTAMP) END) AS start_time,
                   start_latitude, start_longitude, end_latitude, end_longitude
            FROM trip_requests
        )
    )
    SELECT * FROM requests
),
priced AS (
    SELECT 'taxi' AS service, start_latitude AS a, start_longitude AS b, end_latitude AS c, end_longitude AS d, fare_amount AS cost
    FROM (SELECT DISTINCT ON (trip_id) * FROM valid_trips)
    UNION ALL
    SELECT service, start_latitude, start_longitude, end_latitude, end_longitude, cost
    FROM (
        SELECT 'uber' AS service, request_id, cost FROM (SELECT DISTINCT * FROM scanned_uber) WHERE displayname = 'uberX'
        UNION ALL
        SELECT 'lyft', request_id, cost FROM (SELECT DISTINCT * FROM scanned_lyft) WHERE displayname = 'Lyft'
    ) JOIN parsed_requests USING (request_id)
    WHERE status = 'ok' AND cost IS NOT NULL
),
routed AS (
    SELECT service, cost, CAST(floor(100 * CAST(a AS DOUBLE)) AS INTEGER) AS start_lat, CAST(floor(100 * CAST(b AS DOUBLE)) AS INTEGER) AS start_lon,
           CAST(floor(100 * CAST(c AS DOUBLE)) AS INTEGER) AS end_lat, CAST(floor(100 * CAST(d AS DOUBLE)) AS INTEGER) AS end_lon
    FROM priced
    WHERE a BETWEEN -180 AND 180 AND b BETWEEN -180 AND 180 AND c BETWEEN -180 AND 180 AND d BETWEEN -180 AND 180
)
SELECT start_lat, start_lon, end_lat, end_lon,
       count(*) FILTER (WHERE service = 'taxi') AS taxi_trips,
       count(*) FILTER (WHERE service = 'uber') AS uber_quotes,
       count(*) FILTER (WHERE service = 'lyft') AS lyft_quotes,
       avg(cost) FILTER (WHERE service = 'taxi') AS taxi_fare,
       avg(cost) FILTER (WHERE service = 'uber') AS uber_cost,
       avg(cost) FILTER (WHERE service = 'lyft') AS lyft_cost
FROM routed GROUP BY ALL
HAVING taxi_trips > 0 AND uber_quotes + lyft_quotes > 0

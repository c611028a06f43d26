-- Clean trips from raw trip_records: NaN as null, strict wall-clock parsing,
-- range validation where null breaks no rule, keep-first de-duplication on
-- (pickup, trip_distance, total_amount), then the enrichment columns.
WITH raw AS (
    SELECT
        row_id, source_file, VendorID,
        trim(tpep_pickup_datetime, E' \t\n\r\f\v') AS pickup_text,
        trim(tpep_dropoff_datetime, E' \t\n\r\f\v') AS dropoff_text,
        passenger_count,
        CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS trip_distance,
        CASE WHEN isnan(pickup_longitude) THEN NULL ELSE pickup_longitude END AS pickup_longitude,
        CASE WHEN isnan(pickup_latitude) THEN NULL ELSE pickup_latitude END AS pickup_latitude,
        RatecodeID, store_and_fwd_flag,
        CASE WHEN isnan(dropoff_longitude) THEN NULL ELSE dropoff_longitude END AS dropoff_longitude,
        CASE WHEN isnan(dropoff_latitude) THEN NULL ELSE dropoff_latitude END AS dropoff_latitude,
        payment_type,
        CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END AS fare_amount,
        CASE WHEN isnan(extra) THEN NULL ELSE extra END AS extra,
        CASE WHEN isnan(mta_tax) THEN NULL ELSE mta_tax END AS mta_tax,
        CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END AS tip_amount,
        CASE WHEN isnan(tolls_amount) THEN NULL ELSE tolls_amount END AS tolls_amount,
        CASE WHEN isnan(improvement_surcharge) THEN NULL ELSE improvement_surcharge END AS improvement_surcharge,
        CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS total_amount
    FROM trip_records
),
parsed AS (
    SELECT
        * EXCLUDE (pickup_text, dropoff_text),
        CASE WHEN regexp_full_match(pickup_text, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
            THEN TRY_CAST(substr(pickup_text, 1, 10) || ' ' || substr(pickup_text, 12) AS TIMESTAMP) END
            AS tpep_pickup_datetime,
        CASE WHEN regexp_full_match(dropoff_text, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
            THEN TRY_CAST(substr(dropoff_text, 1, 10) || ' ' || substr(dropoff_text, 12) AS TIMESTAMP) END
            AS tpep_dropoff_datetime
    FROM raw
),
timed AS (
    SELECT *, (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 6e7 AS trip_duration_min
    FROM parsed
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
),
valid AS (
    SELECT * FROM timed
    WHERE NOT coalesce(trip_distance <= 0 OR trip_distance > 500, false)
      AND NOT coalesce(passenger_count < 0 OR passenger_count > 8, false)
      AND NOT coalesce(total_amount <= 0, false)
      AND NOT coalesce(trip_duration_min <= 0 OR trip_duration_min > 1440, false)
      AND NOT coalesce(pickup_latitude < 40 OR pickup_latitude > 42, false)
      AND NOT coalesce(pickup_longitude < -75 OR pickup_longitude > -72, false)
      AND NOT coalesce(dropoff_latitude < 40 OR dropoff_latitude > 42, false)
      AND NOT coalesce(dropoff_longitude < -75 OR dropoff_longitude > -72, false)
),
kept AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY tpep_pickup_datetime, trip_distance, total_amount ORDER BY row_id) = 1
)
SELECT
    row_id, source_file, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
    trip_distance, pickup_longitude, pickup_latitude, RatecodeID, store_and_fwd_flag,
    dropoff_longitude, dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount,
    tolls_amount, improvement_surcharge, total_amount,
    trip_duration_min,
    total_amount / nullif(trip_duration_min, 0) AS revenue_per_min,
    total_amount / nullif(trip_distance, 0) AS revenue_per_mile,
    coalesce(total_amount / nullif(trip_distance, 0) < 1.5 AND trip_distance > 5, false)
        OR coalesce(trip_duration_min > 120, false)
        OR coalesce(total_amount > 150, false) AS is_anomaly,
    CASE WHEN trip_distance > 0 AND trip_distance <= 2 THEN 'curta'
         WHEN trip_distance > 2 AND trip_distance <= 10 THEN 'media'
         WHEN trip_distance > 10 AND trip_distance <= 500 THEN 'longa' END AS distance_category,
    CASE WHEN trip_duration_min > 0 AND trip_duration_min <= 5 THEN 'muito_curta'
         WHEN trip_duration_min > 5 AND trip_duration_min <= 30 THEN 'normal'
         WHEN trip_duration_min > 30 AND trip_duration_min <= 1440 THEN 'longa' END AS duration_category,
    CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
    CASE WHEN hour(tpep_pickup_datetime) BETWEEN 5 AND 11 THEN 'manhã'
         WHEN hour(tpep_pickup_datetime) BETWEEN 12 AND 16 THEN 'tarde'
         WHEN hour(tpep_pickup_datetime) BETWEEN 17 AND 20 THEN 'noite'
         ELSE 'madrugada' END AS period,
    isodow(tpep_pickup_datetime) >= 6 AS is_weekend
FROM kept

-- Every raw trip_records row with its parsed times, signed minutes, NaN-free
-- key columns, flags and the first cleaning rule it breaks (null if none).
WITH raw AS (
    SELECT
        row_id, source_file,
        trim(tpep_pickup_datetime, E' \t\n\r\f\v') AS pickup_text,
        trim(tpep_dropoff_datetime, E' \t\n\r\f\v') AS dropoff_text,
        passenger_count,
        CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS trip_distance,
        CASE WHEN isnan(pickup_longitude) THEN NULL ELSE pickup_longitude END AS pickup_longitude,
        CASE WHEN isnan(pickup_latitude) THEN NULL ELSE pickup_latitude END AS pickup_latitude,
        CASE WHEN isnan(dropoff_longitude) THEN NULL ELSE dropoff_longitude END AS dropoff_longitude,
        CASE WHEN isnan(dropoff_latitude) THEN NULL ELSE dropoff_latitude END AS dropoff_latitude,
        CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS total_amount
    FROM trip_records
),
parsed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(pickup_text, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
            THEN TRY_CAST(substr(pickup_text, 1, 10) || ' ' || substr(pickup_text, 12) AS TIMESTAMP) END AS pickup,
        CASE WHEN regexp_full_match(dropoff_text, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
            THEN TRY_CAST(substr(dropoff_text, 1, 10) || ' ' || substr(dropoff_text, 12) AS TIMESTAMP) END AS dropoff
    FROM raw
),
timed AS (
    SELECT *, (epoch_us(dropoff) - epoch_us(pickup)) / 6e7 AS trip_duration_min FROM parsed
)
SELECT
    row_id, source_file, pickup, dropoff, trip_duration_min, trip_distance, total_amount,
    pickup IS NOT NULL AND dropoff IS NOT NULL AS is_timed,
    CASE
        WHEN pickup IS NULL THEN 'pickup_time'
        WHEN dropoff IS NULL THEN 'dropoff_time'
        WHEN coalesce(trip_distance <= 0 OR trip_distance > 500, false) THEN 'distance'
        WHEN coalesce(passenger_count < 0 OR passenger_count > 8, false) THEN 'passengers'
        WHEN coalesce(total_amount <= 0, false) THEN 'total'
        WHEN coalesce(trip_duration_min <= 0 OR trip_duration_min > 1440, false) THEN 'duration'
        WHEN coalesce(pickup_latitude < 40 OR pickup_latitude > 42, false) THEN 'pickup_latitude'
        WHEN coalesce(pickup_longitude < -75 OR pickup_longitude > -72, false) THEN 'pickup_longitude'
        WHEN coalesce(dropoff_latitude < 40 OR dropoff_latitude > 42, false) THEN 'dropoff_latitude'
        WHEN coalesce(dropoff_longitude < -75 OR dropoff_longitude > -72, false) THEN 'dropoff_longitude'
    END AS reason
FROM timed

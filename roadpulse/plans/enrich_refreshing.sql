-- Every alert with the description version in force at its event time (an as-of join).
WITH distinct_updates AS (SELECT DISTINCT * FROM description_updates),
one_per_instant AS (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id, updated_at
                                 ORDER BY vehicle_brand NULLS FIRST, driver_name NULLS FIRST,
                                          license_plate NULLS FIRST) AS rn
    FROM distinct_updates
), all_versions AS (
    SELECT vehicle_id, CAST(NULL AS TIMESTAMPTZ) AS valid_from, vehicle_brand, driver_name, license_plate,
           'table' AS source
    FROM vehicle_description
    UNION ALL
    SELECT vehicle_id, updated_at, vehicle_brand, driver_name, license_plate, 'update' FROM one_per_instant
    WHERE rn = 1
), versions AS (
    SELECT vehicle_id, CAST(row_number() OVER w AS INTEGER) AS version, valid_from,
           lead(valid_from) OVER w AS valid_to, vehicle_brand, driver_name, license_plate, source
    FROM all_versions WINDOW w AS (PARTITION BY vehicle_id ORDER BY valid_from NULLS FIRST)
), fixes AS (
    SELECT seq, vehicle_id, location.lat AS latitude, location.lon AS longitude, ts,
           lag(location.lat) OVER w AS prev_latitude,
           lag(location.lon) OVER w AS prev_longitude,
           lag(ts) OVER w AS prev_ts
    FROM vehicle_location
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY ts, seq)
), parts AS (
    SELECT *,
           pow(sin(radians((latitude - prev_latitude) / 2)), 2)
             + cos(radians(prev_latitude)) * cos(radians(latitude))
               * pow(sin(radians((longitude - prev_longitude) / 2)), 2) AS h,
           CAST(floor(ts / 1000) - floor(prev_ts / 1000) AS DOUBLE) AS elapsed
    FROM fixes
), vehicle_speed AS (
    SELECT seq, vehicle_id, latitude, longitude, prev_latitude, prev_longitude, ts, prev_ts,
           CASE WHEN prev_ts IS NULL THEN 0.0
                WHEN latitude IS NULL OR longitude IS NULL OR prev_latitude IS NULL OR prev_longitude IS NULL
                     OR elapsed = 0 THEN NULL
                ELSE 2 * 6371.0 * asin(sqrt(CASE WHEN h > 1 THEN 1.0 ELSE h END)) / elapsed * 3600 END AS speed_kmh
    FROM parts
), sensor_alerts AS (
    SELECT vehicle_id, 'ENGINE_OVERHEAT' AS alert_type, engine_temperature AS alert_value, ts, seq AS source_seq
    FROM vehicle_info WHERE engine_temperature > 210
    UNION ALL
    SELECT vehicle_id, 'EXCESSIVE_RPM' AS alert_type, average_rpm AS alert_value, ts, seq AS source_seq
    FROM vehicle_info WHERE average_rpm > 7500
), alerts_all AS (
    SELECT vehicle_id, 'EXCESSIVE_SPEED' AS alert_type, CAST(trunc(speed_kmh) AS INTEGER) AS alert_value, ts,
           seq AS source_seq
    FROM vehicle_speed WHERE speed_kmh > 120
    UNION ALL
    SELECT * FROM sensor_alerts
), starts AS (
    SELECT vehicle_id, coalesce(epoch_us(valid_from), -4611686018427387904) AS start_us, vehicle_brand,
           driver_name, license_plate
    FROM versions
), timed AS (SELECT *, ts * 1000 AS t_us FROM alerts_all)
SELECT a.vehicle_id, a.alert_type, a.alert_value, a.ts, a.source_seq, s.vehicle_brand, s.driver_name,
       s.license_plate
FROM timed a ASOF LEFT JOIN starts s ON a.vehicle_id = s.vehicle_id AND a.t_us >= s.start_us

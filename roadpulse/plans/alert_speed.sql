-- Speeding alerts: fixes faster than 120 km/h, value truncated toward zero.
WITH fixes AS (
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
)
SELECT vehicle_id, 'EXCESSIVE_SPEED' AS alert_type, CAST(trunc(speed_kmh) AS INTEGER) AS alert_value, ts,
       seq AS source_seq
FROM vehicle_speed WHERE speed_kmh > 120

-- One overview row per reporting vehicle.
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
), loc AS (SELECT vehicle_id, count(*) AS n, max(ts) AS hi FROM vehicle_location GROUP BY 1),
info AS (SELECT vehicle_id, count(*) AS n, max(ts) AS hi FROM vehicle_info GROUP BY 1),
al AS (SELECT vehicle_id, count(*) AS n FROM alerts_all GROUP BY 1)
SELECT coalesce(loc.vehicle_id, info.vehicle_id) AS vehicle_id, coalesce(loc.n, 0) AS fixes,
       coalesce(info.n, 0) AS readings, coalesce(al.n, 0) AS alerts, greatest(loc.hi, info.hi) AS last_ts,
       coalesce(loc.vehicle_id, info.vehicle_id) IN (SELECT vehicle_id FROM vehicle_description) AS registered
FROM loc FULL JOIN info ON loc.vehicle_id = info.vehicle_id
LEFT JOIN al ON al.vehicle_id = coalesce(loc.vehicle_id, info.vehicle_id)

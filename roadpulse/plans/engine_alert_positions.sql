-- Engine alerts with the vehicle's latest usable fix at or before the alert.
WITH alerts AS (
    SELECT 'ENGINE_OVERHEAT' AS alert_type, seq AS source_seq, vehicle_id, engine_temperature AS alert_value, ts
    FROM vehicle_info WHERE engine_temperature > 210
    UNION ALL
    SELECT 'EXCESSIVE_RPM', seq, vehicle_id, average_rpm, ts FROM vehicle_info WHERE average_rpm > 7500
), fixes AS (
    SELECT vehicle_id, ts, arg_max(location, seq) AS location
    FROM vehicle_location
    WHERE location.lat BETWEEN -90 AND 90 AND location.lon BETWEEN -180 AND 180
    GROUP BY vehicle_id, ts
)
SELECT a.*, f.location.lat AS lat, f.location.lon AS lon, a.ts - f.ts AS position_age_ms
FROM alerts a ASOF LEFT JOIN fixes f ON a.vehicle_id = f.vehicle_id AND a.ts >= f.ts

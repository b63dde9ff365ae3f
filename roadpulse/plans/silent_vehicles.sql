-- Vehicles whose last fix is more than 15 minutes before the fleet's latest fix.
WITH last AS (SELECT vehicle_id, max(ts) AS last_ts FROM vehicle_location GROUP BY vehicle_id)
SELECT vehicle_id, last_ts, (SELECT max(ts) FROM vehicle_location) - last_ts AS silent_ms
FROM last
WHERE (SELECT max(ts) FROM vehicle_location) - last_ts > 900000

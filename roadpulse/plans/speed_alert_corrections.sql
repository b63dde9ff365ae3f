-- Speeding alerts from fixes in arrival order without late ones, against those from all fixes by device time.
WITH arrivals AS (
    SELECT *, max(ts) OVER (PARTITION BY vehicle_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
    FROM vehicle_location
), sides AS (
    SELECT 'live' AS side, * EXCLUDE (latest) FROM arrivals WHERE latest IS NULL OR ts > latest
    UNION ALL
    SELECT 'complete', * FROM vehicle_location
), fixes AS (
    SELECT side, seq, vehicle_id, location.lat AS latitude, location.lon AS longitude, ts,
           lag(location.lat) OVER w AS prev_latitude,
           lag(location.lon) OVER w AS prev_longitude,
           lag(ts) OVER w AS prev_ts
    FROM sides
    WINDOW w AS (PARTITION BY side, vehicle_id ORDER BY ts, seq)
), parts AS (
    SELECT *,
           pow(sin(radians((latitude - prev_latitude) / 2)), 2)
             + cos(radians(prev_latitude)) * cos(radians(latitude))
               * pow(sin(radians((longitude - prev_longitude) / 2)), 2) AS h,
           CAST(floor(ts / 1000) - floor(prev_ts / 1000) AS DOUBLE) AS elapsed
    FROM fixes
), alerts AS (
    SELECT side, seq AS source_seq, vehicle_id, ts,
           CAST(trunc(2 * 6371.0 * asin(sqrt(least(h, 1.0))) / elapsed * 3600) AS INTEGER) AS alert_value
    FROM parts
    WHERE h IS NOT NULL AND elapsed <> 0 AND 2 * 6371.0 * asin(sqrt(least(h, 1.0))) / elapsed * 3600 > 120
), pairs AS (
    SELECT source_seq, any_value(vehicle_id) AS vehicle_id, any_value(ts) AS ts,
           max(alert_value) FILTER (side = 'live') AS live_value,
           max(alert_value) FILTER (side = 'complete') AS complete_value
    FROM alerts GROUP BY source_seq
)
SELECT source_seq, vehicle_id, ts,
       CASE WHEN live_value IS NULL THEN 'missed' WHEN complete_value IS NULL THEN 'spurious' ELSE 'changed' END AS correction,
       live_value, complete_value
FROM pairs WHERE live_value IS DISTINCT FROM complete_value

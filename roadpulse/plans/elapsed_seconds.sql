-- Whole seconds between each fix and the vehicle's previous fix.
WITH fixes AS (
    SELECT seq, vehicle_id, location.lat AS latitude, location.lon AS longitude, ts,
           lag(location.lat) OVER w AS prev_latitude,
           lag(location.lon) OVER w AS prev_longitude,
           lag(ts) OVER w AS prev_ts
    FROM vehicle_location
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY ts, seq)
)
SELECT seq, vehicle_id, (ts // 1000) - (prev_ts // 1000) AS elapsed_seconds FROM fixes

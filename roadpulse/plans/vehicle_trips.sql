-- Trips: a new trip at a vehicle's first fix and after every device-time gap over 10 minutes.
WITH paired AS (
    SELECT vehicle_id, ts, seq, lag(ts) OVER (PARTITION BY vehicle_id ORDER BY ts, seq) AS prev_ts
    FROM vehicle_location
), numbered AS (
    SELECT *, sum(CASE WHEN prev_ts IS NULL OR ts - prev_ts > 600000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY vehicle_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS trip_no
    FROM paired
)
SELECT vehicle_id, CAST(trip_no AS INTEGER) AS trip_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS fixes
FROM numbered GROUP BY vehicle_id, trip_no

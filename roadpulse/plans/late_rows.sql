-- Arrival-order lateness: the vehicle's greatest earlier ts, and late when ts <= that - 1000.
WITH audited AS (
    SELECT seq, vehicle_id, ts,
           max(ts) OVER (PARTITION BY vehicle_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             AS prior_max_ts
    FROM vehicle_location
)
SELECT seq, vehicle_id, ts, prior_max_ts, coalesce(ts <= prior_max_ts - 1000, false) AS late
FROM audited

-- Fixes with device time as a UTC instant.
SELECT seq, vehicle_id, ts, make_timestamp(ts * 1000) AS event_time FROM vehicle_location

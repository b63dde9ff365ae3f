-- Fixes with the nested position flattened.
SELECT seq, vehicle_id, location.lat AS latitude, location.lon AS longitude, ts FROM vehicle_location

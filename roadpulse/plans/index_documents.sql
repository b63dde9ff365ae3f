-- Location search documents for possible positions: id as text, time as a UTC instant.
SELECT seq, CAST(vehicle_id AS VARCHAR) AS vehicle_id,
       struct_pack(lat := location.lat, lon := location.lon) AS location, make_timestamp(ts * 1000) AS ts
FROM vehicle_location
WHERE location.lat BETWEEN -90 AND 90 AND location.lon BETWEEN -180 AND 180

-- Fixes without a usable position, with the first failing reason.
SELECT seq, vehicle_id, ts,
       CASE WHEN location IS NULL THEN 'null_location'
            WHEN location.lat IS NULL OR location.lon IS NULL THEN 'null_coordinate'
            ELSE 'out_of_range' END AS reason
FROM vehicle_location
WHERE location IS NULL OR location.lat IS NULL OR location.lon IS NULL
   OR NOT (location.lat BETWEEN -90 AND 90 AND location.lon BETWEEN -180 AND 180)

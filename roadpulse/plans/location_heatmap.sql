-- Fixes and distinct vehicles per 0.1-degree cell over possible positions.
SELECT CAST(floor(location.lat * 10) AS INTEGER) AS lat_cell, CAST(floor(location.lon * 10) AS INTEGER) AS lon_cell,
       count(*) AS fixes, count(DISTINCT vehicle_id) AS vehicles
FROM vehicle_location
WHERE location.lat BETWEEN -90 AND 90 AND location.lon BETWEEN -180 AND 180
GROUP BY 1, 2

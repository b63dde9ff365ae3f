-- First arrival of each distinct fix (vehicle, ts, lat, lon; nulls equal) with its copy count.
WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY vehicle_id, ts, location.lat, location.lon ORDER BY seq) AS rn,
           count(*) OVER (PARTITION BY vehicle_id, ts, location.lat, location.lon) AS copies
    FROM vehicle_location
)
SELECT seq, vehicle_id, location, ts, copies FROM numbered WHERE rn = 1

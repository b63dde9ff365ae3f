-- Distance per vehicle and UTC day over consecutive usable fixes (order ts, seq).
WITH usable AS (
    SELECT seq, vehicle_id, location.lat AS lat, location.lon AS lon, ts
    FROM vehicle_location
    WHERE location.lat BETWEEN -90 AND 90 AND location.lon BETWEEN -180 AND 180
), paired AS (
    SELECT *, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
    FROM usable WINDOW w AS (PARTITION BY vehicle_id ORDER BY ts, seq)
), stepped AS (
    SELECT *,
           pow(sin(radians((lat - plat) / 2)), 2)
             + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians((lon - plon) / 2)), 2) AS h
    FROM paired
)
SELECT vehicle_id, CAST(make_timestamp((ts - ts % 86400000) * 1000) AS DATE) AS day,
       sum(coalesce(2 * 6371.0 * asin(sqrt(CASE WHEN h > 1 THEN 1.0 ELSE h END)), 0.0)) AS distance_km,
       count(*) AS fixes
FROM stepped GROUP BY 1, 2

-- Each vehicle's usable fix with the greatest (ts, seq).
SELECT vehicle_id, lat, lon, ts, seq FROM (
    SELECT vehicle_id, location.lat AS lat, location.lon AS lon, ts, seq,
           row_number() OVER (PARTITION BY vehicle_id ORDER BY ts DESC, seq DESC) AS rn
    FROM vehicle_location
    WHERE location.lat BETWEEN -90 AND 90 AND location.lon BETWEEN -180 AND 180
) WHERE rn = 1

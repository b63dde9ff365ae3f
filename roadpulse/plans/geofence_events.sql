-- Every fix tested against every zone, then compared with the vehicle's fix before.
WITH edges AS (
    SELECT zone_id, ring[i] AS a, ring[i % len(ring) + 1] AS b
    FROM (SELECT zone_id, ring, unnest(range(1, len(ring) + 1)) AS i FROM geofences
          WHERE len(ring) >= 3 AND len(list_filter(ring, lambda p: p.lat IS NULL OR p.lon IS NULL)) = 0)
), fixes AS (
    SELECT seq, vehicle_id, ts, location.lat AS lat, location.lon AS lon,
           lag(seq) OVER (PARTITION BY vehicle_id ORDER BY ts, seq) AS prev_seq
    FROM vehicle_location
    WHERE location.lat BETWEEN -90 AND 90 AND location.lon BETWEEN -180 AND 180
), inside AS (
    SELECT seq, zone_id
    FROM fixes JOIN edges ON (a.lat > lat) <> (b.lat > lat)
         AND lon < a.lon + (lat - a.lat) * (b.lon - a.lon) / (b.lat - a.lat)
    GROUP BY seq, zone_id HAVING count(*) % 2 = 1
), changes AS (
    SELECT f.seq, i.zone_id, 'enter' AS event
    FROM fixes f JOIN inside i ON i.seq = f.seq
    WHERE f.prev_seq IS NOT NULL AND (f.prev_seq, i.zone_id) NOT IN (SELECT (seq, zone_id) FROM inside)
    UNION ALL
    SELECT f.seq, i.zone_id, 'exit'
    FROM fixes f JOIN inside i ON i.seq = f.prev_seq
    WHERE (f.seq, i.zone_id) NOT IN (SELECT (seq, zone_id) FROM inside)
)
SELECT seq, zone_id, zone_name, vehicle_id, ts, event
FROM changes JOIN fixes USING (seq) JOIN geofences USING (zone_id)

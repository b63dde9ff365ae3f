-- Reporting vehicles without a dimension row, with row counts and time span.
WITH loc AS (SELECT vehicle_id, count(*) AS n, min(ts) AS lo, max(ts) AS hi FROM vehicle_location GROUP BY 1),
     info AS (SELECT vehicle_id, count(*) AS n, min(ts) AS lo, max(ts) AS hi FROM vehicle_info GROUP BY 1)
SELECT coalesce(loc.vehicle_id, info.vehicle_id) AS vehicle_id, coalesce(loc.n, 0) AS location_rows,
       coalesce(info.n, 0) AS info_rows, least(loc.lo, info.lo) AS first_ts, greatest(loc.hi, info.hi) AS last_ts
FROM loc FULL JOIN info ON loc.vehicle_id = info.vehicle_id
WHERE coalesce(loc.vehicle_id, info.vehicle_id) NOT IN (SELECT vehicle_id FROM vehicle_description)

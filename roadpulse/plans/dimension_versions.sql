-- Every description a vehicle had: its table row first (valid from the beginning), then its
-- updates by time; repeats count once, and of rows for one instant the smallest details stay.
WITH distinct_updates AS (SELECT DISTINCT * FROM description_updates),
one_per_instant AS (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id, updated_at
                                 ORDER BY vehicle_brand NULLS FIRST, driver_name NULLS FIRST,
                                          license_plate NULLS FIRST) AS rn
    FROM distinct_updates
), all_versions AS (
    SELECT vehicle_id, CAST(NULL AS TIMESTAMPTZ) AS valid_from, vehicle_brand, driver_name, license_plate,
           'table' AS source
    FROM vehicle_description
    UNION ALL
    SELECT vehicle_id, updated_at, vehicle_brand, driver_name, license_plate, 'update' FROM one_per_instant
    WHERE rn = 1
), versions AS (
    SELECT vehicle_id, CAST(row_number() OVER w AS INTEGER) AS version, valid_from,
           lead(valid_from) OVER w AS valid_to, vehicle_brand, driver_name, license_plate, source
    FROM all_versions WINDOW w AS (PARTITION BY vehicle_id ORDER BY valid_from NULLS FIRST)
)
SELECT * FROM versions

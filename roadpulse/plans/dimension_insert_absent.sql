-- Final dimension after loading incoming rows: existing rows unchanged, plus, for each absent vehicle,
-- its earliest complete incoming row (ties by brand, driver, plate as bytes).
WITH accepted AS (
    SELECT * FROM description_updates
    WHERE vehicle_brand IS NOT NULL AND driver_name IS NOT NULL AND license_plate IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id
                                 ORDER BY updated_at, vehicle_brand, driver_name, license_plate) AS rn
    FROM accepted
)
SELECT vehicle_id, vehicle_brand, driver_name, license_plate, 'existing' AS origin FROM vehicle_description
UNION ALL
SELECT vehicle_id, vehicle_brand, driver_name, license_plate, 'inserted' AS origin
FROM ranked
WHERE rn = 1 AND vehicle_id NOT IN (SELECT vehicle_id FROM vehicle_description)

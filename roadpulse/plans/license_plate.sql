-- Derived licence plate of every reporting vehicle id: L(i mod 26), L((i div 26) mod 26),
-- i zero-padded to six digits (first six characters if longer), L((i div 10) mod 26).
WITH ids AS (SELECT vehicle_id FROM vehicle_location UNION SELECT vehicle_id FROM vehicle_info)
SELECT vehicle_id,
       chr(65 + CAST(vehicle_id % 26 AS INTEGER)) || chr(65 + CAST((vehicle_id // 26) % 26 AS INTEGER))
         || lpad(CAST(vehicle_id AS VARCHAR), 6, '0') || chr(65 + CAST((vehicle_id // 10) % 26 AS INTEGER))
         AS license_plate
FROM ids WHERE vehicle_id IS NOT NULL

-- Readings that raise both an overheat and a high-RPM alert.
SELECT seq, vehicle_id, ts, engine_temperature, average_rpm
FROM vehicle_info
WHERE engine_temperature > 210 AND average_rpm > 7500

-- Overheat (> 210) and high-RPM (> 7500) alerts from engine readings; one reading can raise both.
SELECT vehicle_id, 'ENGINE_OVERHEAT' AS alert_type, engine_temperature AS alert_value, ts, seq AS source_seq
FROM vehicle_info WHERE engine_temperature > 210
UNION ALL
SELECT vehicle_id, 'EXCESSIVE_RPM' AS alert_type, average_rpm AS alert_value, ts, seq AS source_seq
FROM vehicle_info WHERE average_rpm > 7500

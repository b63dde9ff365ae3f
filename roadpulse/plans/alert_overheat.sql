-- Overheat alerts: readings above 210 degrees.
SELECT vehicle_id, 'ENGINE_OVERHEAT' AS alert_type, engine_temperature AS alert_value, ts, seq AS source_seq
FROM vehicle_info WHERE engine_temperature > 210

-- High-RPM alerts: readings above 7500 rpm.
SELECT vehicle_id, 'EXCESSIVE_RPM' AS alert_type, average_rpm AS alert_value, ts, seq AS source_seq
FROM vehicle_info WHERE average_rpm > 7500

-- Per vehicle and ten-minute window: readings, mean and peak temperature and RPM.
SELECT vehicle_id, make_timestamp((ts - ts % 600000) * 1000) AS window_start, count(*) AS readings,
       avg(engine_temperature) AS avg_temperature, max(engine_temperature) AS max_temperature,
       avg(average_rpm) AS avg_rpm, max(average_rpm) AS max_rpm
FROM vehicle_info GROUP BY 1, 2

-- Faulty or missing engine readings per vehicle and UTC day.
WITH flagged AS (
    SELECT vehicle_id, CAST(epoch_ms(ts) AS DATE) AS day,
           engine_temperature IS NULL OR engine_temperature IN (-40, 32767) AS no_temperature,
           average_rpm IS NULL OR average_rpm = 0 AS no_rpm
    FROM vehicle_info
)
SELECT vehicle_id, day, count(*) AS readings, count(*) FILTER (no_temperature) AS temperature_faults,
       count(*) FILTER (no_rpm) AS rpm_faults, count(*) FILTER (no_temperature OR no_rpm) AS faulty_readings,
       count(*) FILTER (no_temperature OR no_rpm) / count(*) AS fault_share
FROM flagged GROUP BY vehicle_id, day

-- Maximal runs of consecutive readings above 210 degrees per vehicle, ordered by (ts, seq).
WITH flagged AS (
    SELECT *, coalesce(engine_temperature > 210, false) AS hot FROM vehicle_info
), runs AS (
    SELECT *, sum(CASE WHEN hot THEN 0 ELSE 1 END)
                OVER (PARTITION BY vehicle_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS run_key
    FROM flagged
)
SELECT vehicle_id, arg_min(seq, (ts, seq)) AS start_seq, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) AS readings, max(engine_temperature) AS max_temperature
FROM runs WHERE hot GROUP BY vehicle_id, run_key

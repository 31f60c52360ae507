WITH latest AS (
    FROM scored_readings QUALIFY seq = max(seq) OVER (PARTITION BY device_id, event_time)
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY event_time)
        - row_number() OVER (PARTITION BY device_id, measurement ORDER BY event_time) AS run
    FROM latest
)
SELECT device_id, min(event_time) AS started_at, max(event_time) AS ended_at, measurement, count(*) AS n_readings,
    count(*) FILTER (anomaly >= 0.7) AS n_flagged
FROM runs GROUP BY device_id, measurement, run HAVING count(*) >= 6

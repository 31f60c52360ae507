WITH copies AS (
    SELECT *, min(seq) OVER (
        PARTITION BY device_id, event_time, measurement, prediction, error, anomaly, prediction_next
    ) AS first_seq
    FROM scored_readings
)
SELECT seq, device_id, 'repeat' AS finding, first_seq AS other_seq FROM copies WHERE seq > first_seq
UNION ALL
SELECT seq, device_id, if(prediction = 0 AND error = 0 AND anomaly = 0, 'reset', 'gap'), lag(seq) OVER arrival
FROM copies WHERE seq = first_seq
WINDOW arrival AS (PARTITION BY device_id ORDER BY seq)
QUALIFY prediction <> lag(prediction_next) OVER arrival

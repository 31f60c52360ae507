SELECT device_id, event_time, measurement, anomaly, prediction_next, max(event_time) OVER device AS newest_time,
    count(*) OVER device AS n_readings, count(*) FILTER (anomaly >= 0.7) OVER device AS n_flagged
FROM all_enriched WHERE reason IS NULL
WINDOW device AS (PARTITION BY device_id)
QUALIFY row_number() OVER (device ORDER BY msg_offset, topic, partition_no) = n_readings

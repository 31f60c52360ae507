SELECT topic, partition_no, msg_offset, device_id, event_time::DATE AS event_date, event_time, measurement,
    prediction, error, anomaly, prediction_next
FROM all_enriched WHERE reason IS NULL

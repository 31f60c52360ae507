SELECT device_id, row_number() OVER (PARTITION BY device_id ORDER BY msg_offset, topic, partition_no) - 1 AS x,
    measurement, prediction, error, anomaly, anomaly >= 0.7 AS flagged
FROM all_enriched WHERE readable
QUALIFY x >= count(*) OVER (PARTITION BY device_id) - 501

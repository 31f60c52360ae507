WITH changes AS (
    FROM all_enriched WHERE reason IS NULL
    WINDOW arrival AS (PARTITION BY device_id ORDER BY msg_offset, topic, partition_no)
    QUALIFY (anomaly >= 0.7) <> lag(anomaly >= 0.7, 1, false) OVER arrival
)
SELECT device_id,
    (1 + row_number() OVER (PARTITION BY device_id ORDER BY msg_offset, topic, partition_no)) // 2 AS alert_no,
    if(anomaly >= 0.7, 'raised', 'cleared') AS transition,
    topic, partition_no, msg_offset, event_time, measurement, anomaly
FROM changes

SELECT topic, partition_no, msg_offset, device_id, row_number() OVER arrival - 1 AS record_number,
    event_time, measurement, event_time < max(event_time) OVER arrival AS is_late
FROM all_raw WHERE reason IS NULL
WINDOW arrival AS (PARTITION BY device_id ORDER BY msg_offset, topic, partition_no)

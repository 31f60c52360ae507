SELECT topic, partition_no, msg_offset, device_id, event_time, measurement
FROM all_raw WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY device_id, event_time, measurement ORDER BY msg_offset, topic, partition_no) = 1

SELECT topic, partition_no, msg_offset, device_id, event_time, measurement FROM all_raw WHERE reason IS NULL

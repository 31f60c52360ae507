SELECT topic, partition_no, msg_offset, reason, CASE WHEN reason <> 'bad_json' THEN device_id END AS device_id
FROM all_raw WHERE reason IS NOT NULL

SELECT topic, partition_no, msg_offset, CASE WHEN readable THEN device_id END AS device_id
FROM all_raw JOIN group_offsets USING (topic, partition_no)
WHERE consumer_group = 'scoring' AND topic IN ('air_raw', 'air_raw_mobile') AND msg_offset >= next_offset

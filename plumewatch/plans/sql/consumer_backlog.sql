SELECT consumer_group, topic, partition_no, count(*) FILTER (msg_offset < next_offset) AS n_consumed,
    count(*) FILTER (msg_offset >= next_offset) AS n_waiting,
    min(msg_offset) FILTER (msg_offset >= next_offset) AS first_waiting_offset,
    min(sent_at) FILTER (msg_offset >= next_offset) AS oldest_sent_at
FROM group_offsets LEFT JOIN raw_messages USING (topic, partition_no) GROUP BY ALL

SELECT device_id, key_hash % 10 AS home_partition, count(*) AS n_messages,
    count(DISTINCT (topic, partition_no)) AS n_lanes, count(*) FILTER (partition_no <> key_hash % 10) AS n_misrouted,
    count(*) FILTER (msg_key IS DISTINCT FROM encode(device_id)) AS n_wrong_key
FROM all_raw JOIN key_hashes USING (device_id) WHERE readable GROUP BY ALL

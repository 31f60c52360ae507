SELECT n_partitions, p.partition_no, count(device_id) AS n_devices, coalesce(sum(n_rows), 0)::BIGINT AS n_readings,
    count(*) FILTER (key_hash % 10 <> p.partition_no) AS n_moved
FROM (SELECT n_partitions, unnest(range(n_partitions)) AS partition_no FROM unnest([10, 20, 100]) sizes(n_partitions)) p
LEFT JOIN (SELECT device_id, key_hash, count(*) AS n_rows FROM all_readings JOIN key_hashes
    USING (device_id) GROUP BY ALL)
    ON key_hash % n_partitions = p.partition_no
GROUP BY ALL

SELECT device_id, key_hash % 10 AS partition_no, count(*) AS n_readings
FROM all_readings JOIN key_hashes USING (device_id) GROUP BY ALL

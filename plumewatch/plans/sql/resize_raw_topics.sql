SELECT topic || '_v2' AS topic, lane AS partition_no,
    row_number() OVER (PARTITION BY old.topic, lane ORDER BY old.msg_offset, old.partition_no) - 1 AS msg_offset,
    device_id AS msg_key, decode(old.msg_value) AS msg_value
FROM (
    SELECT *, key_hash % CASE topic WHEN 'air_raw' THEN 20 WHEN 'air_raw_mobile' THEN 4 ELSE 10 END AS lane
    FROM all_raw JOIN key_hashes USING (device_id) WHERE readable
) old

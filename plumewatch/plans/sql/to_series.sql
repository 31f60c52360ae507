SELECT seq, device_id, row_number() OVER (PARTITION BY device_id ORDER BY seq) - 1 AS record_number,
    event_time, measurement
FROM usable_readings

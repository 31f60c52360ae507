SELECT seq, device_id, event_time, measurement, reason FROM all_readings

SELECT seq, device_id, event_time, measurement, prediction, anomaly FROM scored_readings WHERE anomaly >= 0.7

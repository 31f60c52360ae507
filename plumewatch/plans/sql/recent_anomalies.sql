SELECT seq, device_id, event_time, measurement, anomaly, (n - 1 - i)::INT AS readings_since
FROM numbered WHERE i >= n - 501 AND flagged

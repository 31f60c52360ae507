SELECT seq, device_id, i AS record_number, event_time, measurement, prediction, error, anomaly, prediction_next
FROM numbered WHERE i >= n - 501

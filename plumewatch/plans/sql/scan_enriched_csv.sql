SELECT file_name, line_no, device_id, event_time, measurement, prediction, error, anomaly, prediction_next
FROM all_lines WHERE readable AND n_fields = 28

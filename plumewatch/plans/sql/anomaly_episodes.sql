SELECT device_id, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS n_readings, min(event_time) AS started_at,
    max(event_time) AS ended_at, max(anomaly) AS peak_anomaly,
    first(measurement ORDER BY anomaly DESC, seq) AS peak_measurement, bool_or(i = n - 1) AS is_open
FROM (SELECT *, i - row_number() OVER (PARTITION BY device_id ORDER BY seq) AS episode FROM numbered WHERE flagged)
GROUP BY device_id, episode

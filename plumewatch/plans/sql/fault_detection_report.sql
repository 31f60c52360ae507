SELECT label_id, l.device_id, fault_kind, count(seq) AS n_readings, count(*) FILTER (anomaly >= 0.7) AS n_flagged,
    max(anomaly) AS max_anomaly,
    min(epoch_us(event_time) - epoch_us(starts_at)) FILTER (anomaly >= 0.7) // 1000000 AS delay_seconds
FROM (SELECT DISTINCT * FROM fault_labels) l
LEFT JOIN scored_readings r
    ON r.device_id = l.device_id AND event_time BETWEEN starts_at AND greatest(starts_at, ends_at)
GROUP BY ALL

SELECT event_date,
    row_number() OVER (PARTITION BY event_date ORDER BY n_flagged DESC, max_anomaly DESC, device_id)::INT AS day_rank,
    device_id, n_readings, n_flagged, max_anomaly
FROM (
    SELECT event_time::DATE AS event_date, device_id, count(*) AS n_readings,
        count(*) FILTER (anomaly >= 0.7) AS n_flagged, max(anomaly) AS max_anomaly
    FROM scored_readings GROUP BY ALL
)
WHERE n_flagged > 0 QUALIFY day_rank <= 10

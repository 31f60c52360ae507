SELECT event_time - to_minutes(minute(event_time) % 10) AS window_start, parameter_code, count(*) AS n_readings,
    count(*) FILTER (anomaly >= 0.7) AS n_flagged, avg(anomaly) AS mean_anomaly, max(anomaly) AS max_anomaly
FROM all_enriched WHERE reason IS NULL GROUP BY ALL

SELECT k::INT AS k, k / 40 AS threshold, count(seq) AS n_flagged, count(DISTINCT device_id) AS n_devices,
    count(*) FILTER (previous < k / 40) AS n_episodes
FROM range(1, 41) levels(k)
LEFT JOIN (SELECT *, lag(anomaly, 1, 0) OVER (PARTITION BY device_id ORDER BY seq) AS previous FROM scored_readings)
    ON anomaly >= k / 40
GROUP BY levels.k

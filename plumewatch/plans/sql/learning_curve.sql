SELECT parameter_code, (2 ** floor(log2(i + 0.5)))::BIGINT AS band_start, count(*) AS n_readings,
    count(DISTINCT device_id) AS n_devices, avg(anomaly) AS mean_anomaly, count(*) FILTER (flagged) AS n_flagged,
    avg(abs(prediction - measurement)) AS mae
FROM numbered WHERE i >= 2 GROUP BY ALL

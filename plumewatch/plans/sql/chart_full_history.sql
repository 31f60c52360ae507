SELECT device_id, (i * least(n, 501) // n)::INT AS slot, min(i) AS first_x, count(*) AS n_readings,
    min(measurement) AS min_measurement, max(measurement) AS max_measurement, avg(prediction) AS mean_prediction,
    max(error) AS max_error, max(anomaly) AS max_anomaly, count(*) FILTER (flagged) AS n_flagged
FROM numbered GROUP BY ALL

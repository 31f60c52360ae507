SELECT device_id, count(miss) AS n_judged, avg(miss) AS mae, sqrt(avg(miss * miss)) AS rmse, max(miss) AS max_miss,
    avg(change) AS naive_mae
FROM (
    SELECT device_id, CASE WHEN i > 0 THEN abs(prediction - measurement) END AS miss,
        abs(measurement - lag(measurement) OVER (PARTITION BY device_id ORDER BY seq)) AS change
    FROM numbered
)
GROUP BY device_id

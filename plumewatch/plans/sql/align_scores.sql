SELECT seq, device_id, record_number, prediction,
    if(record_number < 2, 0, lag(abs(prediction - measurement)) OVER (PARTITION BY device_id ORDER BY seq)) AS error,
    if(record_number < 2, 0, raw_score) AS anomaly, coalesce(forecast, 0) AS prediction_next
FROM (
    SELECT *, row_number() OVER arrival - 1 AS record_number, coalesce(lag(forecast) OVER arrival, 0) AS prediction
    FROM inferences WINDOW arrival AS (PARTITION BY device_id ORDER BY seq)
)

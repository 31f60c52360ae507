SELECT seq, device_id, measurement, coalesce(lag(forecast) OVER arrival, 0) AS prediction,
    CASE WHEN row_number() OVER arrival > 1 THEN abs(prediction - measurement) END AS same_row_error,
    CASE WHEN row_number() OVER arrival > 2
        THEN abs(coalesce(lag(forecast, 2) OVER arrival, 0) - lag(measurement) OVER arrival) ELSE 0 END AS error
FROM inferences WINDOW arrival AS (PARTITION BY device_id ORDER BY seq)

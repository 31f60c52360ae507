SELECT device_id, count(*) FILTER (i >= 48 AND flagged AND outside) AS n_both,
    count(*) FILTER (i >= 48 AND flagged AND NOT outside) AS n_model_only,
    count(*) FILTER (i >= 48 AND NOT flagged AND outside) AS n_rule_only,
    count(*) FILTER (i >= 48 AND NOT flagged AND NOT outside) AS n_neither
FROM (
    SELECT *, measurement > max(measurement) OVER recent OR measurement < min(measurement) OVER recent AS outside
    FROM numbered WINDOW recent AS (PARTITION BY device_id ORDER BY seq ROWS BETWEEN 48 PRECEDING AND 1 PRECEDING)
)
GROUP BY device_id

SELECT series, x,
    CASE series WHEN 'error' THEN error WHEN 'anomaly' THEN anomaly WHEN 'prediction' THEN prediction
        ELSE measurement END AS y
FROM (
    SELECT *, unnest(['measurement', 'error', 'anomaly', 'prediction', 'flagged']) AS series
    FROM (
        SELECT *, row_number() OVER (ORDER BY msg_offset, topic, partition_no) - 1 AS x
        FROM all_enriched WHERE readable ORDER BY x DESC LIMIT 501
    )
)
WHERE series <> 'flagged' OR anomaly >= 0.7

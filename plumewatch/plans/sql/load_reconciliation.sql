SELECT device_id, count(*) FILTER (sent IS NULL) AS n_files_only, count(*) FILTER (filed IS NULL) AS n_topic_only,
    count(*) FILTER (filed IS NOT NULL AND sent IS NOT NULL) AS n_both,
    count(*) FILTER (len(sent) > len(filed)) AS n_sent_more,
    count(*) FILTER (NOT (list_has_all(sent, filed) AND list_has_all(filed, sent))) AS n_changed
FROM (
    SELECT device_id, list(measurement) FILTER (origin = 'lines') AS filed,
        list(measurement) FILTER (origin = 'raw') AS sent
    FROM checked WHERE origin IN ('lines', 'raw') AND reason IS NULL GROUP BY device_id, event_time
)
GROUP BY device_id

SELECT device_id, count(*) AS n_readings, count(*) FILTER (event_time < newest) AS n_late,
    max(date_diff('minute', event_time, newest)) AS max_late_minutes,
    count(*) FILTER (measurement = earlier) AS n_repeated, count(*) FILTER (measurement <> earlier) AS n_corrected
FROM (
    SELECT *, max(event_time) OVER (PARTITION BY device_id ORDER BY seq) AS newest,
        lag(measurement) OVER (PARTITION BY device_id, event_time ORDER BY seq) AS earlier
    FROM usable_readings
)
GROUP BY device_id

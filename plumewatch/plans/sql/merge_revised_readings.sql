SELECT device_id, event_time, measurement, coalesce(date_of_last_change, '') AS date_of_last_change,
    CASE WHEN origin = 'readings' THEN 'kept'
        WHEN count(seq) OVER (PARTITION BY device_id, event_time) > 0 THEN 'updated' ELSE 'inserted' END AS outcome
FROM checked WHERE origin IN ('readings', 'lines') AND reason IS NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY device_id, event_time
    ORDER BY coalesce(checked.date_of_last_change, '') DESC, origin = 'lines' DESC, seq DESC, file_name DESC,
        line_no DESC
)

WITH steps AS (
    SELECT device_id, lag(event_time) OVER (PARTITION BY device_id ORDER BY event_time) AS gap_start,
        event_time AS gap_end, date_diff('minute', gap_start, gap_end) AS gap_minutes
    FROM (SELECT DISTINCT device_id, event_time FROM usable_readings)
    QUALIFY gap_start IS NOT NULL
), usual AS (
    SELECT device_id, gap_minutes AS usual_minutes FROM steps GROUP BY device_id, gap_minutes
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY count(*) DESC, gap_minutes) = 1
)
FROM steps JOIN usual USING (device_id) WHERE gap_minutes > 2 * usual_minutes

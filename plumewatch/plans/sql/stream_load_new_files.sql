SELECT file_name, count(line_no) AS n_lines, count(*) FILTER (readable) AS n_published,
    count(*) FILTER (NOT readable) AS n_rejected, count(DISTINCT device_id) FILTER (readable) AS n_devices
FROM (SELECT DISTINCT file_name FROM csv_lines) LEFT JOIN all_lines USING (file_name)
GROUP BY file_name

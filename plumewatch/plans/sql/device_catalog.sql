SELECT device_id, count(*) AS n_readings, count(*) FILTER (reason IS NULL) AS n_usable,
    min(event_time) FILTER (reason IS NULL) AS first_time, max(event_time) FILTER (reason IS NULL) AS last_time,
    arg_max(parameter_name, seq) FILTER (parameter_name <> '') AS parameter_name,
    arg_max(units_of_measure, seq) FILTER (units_of_measure <> '') AS units_of_measure,
    arg_max(method_name, seq) FILTER (method_name <> '') AS method_name,
    arg_max(latitude, seq) FILTER (latitude <> '') AS latitude,
    arg_max(longitude, seq) FILTER (longitude <> '') AS longitude
FROM all_readings GROUP BY device_id

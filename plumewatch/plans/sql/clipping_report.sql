SELECT parameter_code, units_of_measure, count(*) AS n_readings, count(*) FILTER (measurement < 0) AS n_below,
    count(*) FILTER (measurement > 0.1) AS n_above, count(DISTINCT bucket)::INT AS n_buckets,
    min(measurement) AS min_measurement, max(measurement) AS max_measurement
FROM usable_readings GROUP BY ALL

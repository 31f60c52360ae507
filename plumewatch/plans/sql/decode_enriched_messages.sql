SELECT topic, partition_no, msg_offset,
    state_code, county_code, site_num, parameter_code, poc, latitude, longitude, datum, parameter_name, date_local,
    time_local, date_gmt, time_gmt, sample_measurement, units_of_measure, mdl, uncertainty, qualifier, method_type,
    method_code, method_name, state_name, county_name, date_of_last_change, prediction, error, anomaly,
    prediction_next
FROM all_enriched WHERE readable

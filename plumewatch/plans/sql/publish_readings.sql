SELECT seq AS msg_offset, key_hash % 10 AS partition_no, device_id AS msg_key, json_object(
    'stateCode', state_code, 'countyCode', county_code, 'siteNum', site_num, 'parameterCode', parameter_code,
    'poc', poc, 'latitude', latitude, 'longitude', longitude, 'datum', datum, 'parameterName', parameter_name,
    'dateLocal', date_local, 'timeLocal', time_local, 'dateGMT', date_gmt, 'timeGMT', time_gmt,
    'sampleMeasurement', sample_measurement, 'unitsOfMeasure', units_of_measure, 'mdl', mdl,
    'uncertainty', uncertainty, 'qualifier', qualifier, 'methodType', method_type, 'methodCode', method_code,
    'methodName', method_name, 'stateName', state_name, 'countyName', county_name,
    'dateOfLastChange', date_of_last_change, 'prediction', 0e0, 'error', 0e0, 'anomaly', 0e0, 'predictionNext', 0e0
)::VARCHAR AS msg_value
FROM all_readings JOIN key_hashes USING (device_id)

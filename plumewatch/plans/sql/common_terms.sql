-- Terms that the other statements in this folder share (DuckDB).
WITH split_lines AS NOT MATERIALIZED (
    SELECT *, string_split(line_text, ',') AS f FROM csv_lines WHERE line_no <> 1
), line_fields AS NOT MATERIALIZED (
    SELECT file_name, line_no, line_text, len(f)::INT AS n_fields,
        f[1] AS state_code, f[2] AS county_code, f[3] AS site_num, f[4] AS parameter_code, f[5] AS poc,
        f[6] AS latitude, f[7] AS longitude, f[8] AS datum, f[9] AS parameter_name, f[10] AS date_local,
        f[11] AS time_local, f[12] AS date_gmt, f[13] AS time_gmt, f[14] AS sample_measurement,
        f[15] AS units_of_measure, f[16] AS mdl, f[17] AS uncertainty, f[18] AS qualifier, f[19] AS method_type,
        f[20] AS method_code, f[21] AS method_name, f[22] AS state_name, f[23] AS county_name,
        f[24] AS date_of_last_change,
        if(len(f) = 28, try_cast(f[25] AS DOUBLE), 0) AS prediction,
        if(len(f) = 28, try_cast(f[26] AS DOUBLE), 0) AS error,
        if(len(f) = 28, try_cast(f[27] AS DOUBLE), 0) AS anomaly,
        if(len(f) = 28, try_cast(f[28] AS DOUBLE), 0) AS prediction_next,
        CASE WHEN len(f) < 24 THEN 'short_line'
            WHEN len(f) = 28 AND NOT list_bool_and([
                regexp_full_match(s, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                    AND coalesce(isfinite(try_cast(s AS DOUBLE)), false) FOR s IN f[25:28]
            ]) THEN 'bad_score' END AS fault
    FROM split_lines
), payloads AS NOT MATERIALIZED (
    SELECT *, decode(msg_value, 'replace') AS body,
        CASE WHEN encode(body) = msg_value AND json_valid(body) AND regexp_matches(body, '^\s*[{]') THEN body END AS j
    FROM (SELECT 'raw' AS origin, * FROM raw_messages UNION ALL SELECT 'enriched', * FROM enriched_messages)
), message_fields AS NOT MATERIALIZED (
    SELECT * EXCLUDE (body, j),
        j ->> 'stateCode' AS state_code, j ->> 'countyCode' AS county_code, j ->> 'siteNum' AS site_num,
        j ->> 'parameterCode' AS parameter_code, j ->> 'poc' AS poc, j ->> 'latitude' AS latitude,
        j ->> 'longitude' AS longitude, j ->> 'datum' AS datum, j ->> 'parameterName' AS parameter_name,
        j ->> 'dateLocal' AS date_local, j ->> 'timeLocal' AS time_local, j ->> 'dateGMT' AS date_gmt,
        j ->> 'timeGMT' AS time_gmt, j ->> 'sampleMeasurement' AS sample_measurement,
        j ->> 'unitsOfMeasure' AS units_of_measure, j ->> 'mdl' AS mdl, j ->> 'uncertainty' AS uncertainty,
        j ->> 'qualifier' AS qualifier, j ->> 'methodType' AS method_type, j ->> 'methodCode' AS method_code,
        j ->> 'methodName' AS method_name, j ->> 'stateName' AS state_name, j ->> 'countyName' AS county_name,
        j ->> 'dateOfLastChange' AS date_of_last_change,
        coalesce(try_cast(j ->> 'prediction' AS DOUBLE), 0) AS prediction,
        coalesce(try_cast(j ->> 'error' AS DOUBLE), 0) AS error,
        coalesce(try_cast(j ->> 'anomaly' AS DOUBLE), 0) AS anomaly,
        coalesce(try_cast(j ->> 'predictionNext' AS DOUBLE), 0) AS prediction_next,
        CASE WHEN j IS NULL THEN 'bad_json'
            WHEN list_has_any(
                json_type(j, ['prediction', 'error', 'anomaly', 'predictionNext']),
                    ['VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT']
            ) THEN 'bad_score' END AS fault
    FROM payloads
), checked AS NOT MATERIALIZED (
    SELECT *,
        concat_ws('-', coalesce(state_code, 'null'), coalesce(county_code, 'null'), coalesce(site_num, 'null'),
            coalesce(parameter_code, 'null'), coalesce(poc, 'null')) AS device_id,
        CASE WHEN regexp_full_match(date_gmt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date_gmt >= '0001'
            AND regexp_full_match(time_gmt, '([01]?[0-9]|2[0-3]):[0-5][0-9]')
            THEN try_strptime(date_gmt || ' ' || time_gmt, '%Y-%m-%d %H:%M') END AS event_time,
        CASE WHEN regexp_full_match(sample_measurement, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(sample_measurement AS DOUBLE))
            THEN try_cast(sample_measurement AS DOUBLE) END AS measurement,
        fault IS NULL AS readable,
        CASE WHEN fault IS NOT NULL THEN fault WHEN event_time IS NULL THEN 'bad_time'
            WHEN measurement IS NULL THEN 'bad_measurement' END AS reason
    FROM (
        SELECT 'readings' AS origin, * FROM readings
        UNION ALL BY NAME SELECT 'lines' AS origin, * FROM line_fields
        UNION ALL BY NAME SELECT * FROM message_fields
    )
), all_readings AS (FROM checked WHERE origin = 'readings'
), all_lines AS (FROM checked WHERE origin = 'lines'
), all_raw AS (FROM checked WHERE origin = 'raw'
), all_enriched AS (FROM checked WHERE origin = 'enriched'
), usable_readings AS (
    SELECT *, floor((least(greatest(measurement, 0), 0.1) + 0.0005) / 0.001)::INT AS bucket,
        ((dayofyear(event_time) - 1) * 124 // 366)::INT AS season_centre
    FROM all_readings WHERE reason IS NULL
), input_vectors AS (
    SELECT *, list_sort([(season_centre + 124 + d) % 124 FOR d IN range(-15, 16)])
        || range(124 + bucket, 175 + bucket) AS bits
    FROM (SELECT DISTINCT season_centre, bucket FROM usable_readings)
), key_hashes AS (
    -- |h| for the JVM's string hash, which runs over UTF-16 units.
    SELECT device_id, least(h, 4294967296 - h) AS key_hash
    FROM (
        SELECT device_id, list_reduce(flatten([
            if(p < 65536, [p], [55296 + (p - 65536) // 1024, 56320 + (p - 65536) % 1024])
            FOR p IN [unicode(c)::BIGINT FOR c IN regexp_extract_all(device_id, '(?s).')]
        ]), lambda h, unit: (h * 31 + unit) % 4294967296) AS h
        FROM (SELECT DISTINCT device_id FROM checked)
    )
), numbered AS (
    SELECT *, anomaly >= 0.7 AS flagged, row_number() OVER (PARTITION BY device_id ORDER BY seq) - 1 AS i,
        count(*) OVER (PARTITION BY device_id) AS n
    FROM scored_readings
)

SELECT month_start,
    CASE grouping(state_code, county_code, site_num) WHEN 0 THEN 'site' WHEN 1 THEN 'county' WHEN 3 THEN 'state'
        ELSE 'all' END AS area_level,
    state_code, county_code, site_num, count(*) AS n_readings, count(DISTINCT device_id) AS n_devices,
    count(*) FILTER (anomaly >= 0.7) AS n_flagged,
        count(DISTINCT device_id) FILTER (anomaly >= 0.7) AS n_flagged_devices,
    avg(anomaly) AS mean_anomaly
FROM (
    SELECT date_trunc('month', event_time)::DATE AS month_start, device_id, anomaly,
        coalesce(state_code, 'null') AS state_code, coalesce(county_code, 'null') AS county_code,
        coalesce(site_num, 'null') AS site_num
    FROM scored_readings
)
GROUP BY month_start, ROLLUP (state_code, county_code, site_num)

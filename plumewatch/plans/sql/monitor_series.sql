SELECT device_id, 'measurement' AS series, i AS x, measurement AS y FROM numbered
UNION ALL SELECT device_id, 'error', i, error FROM numbered
UNION ALL SELECT device_id, 'anomaly', i, anomaly FROM numbered
UNION ALL SELECT device_id, 'prediction', i, prediction FROM numbered
UNION ALL SELECT device_id, 'flagged', i, measurement FROM numbered WHERE flagged

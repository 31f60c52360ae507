SELECT r.seq, r.device_id, f.seq AS flag_seq, f.distance::INT AS distance,
    r.event_time, r.measurement, r.prediction, r.anomaly
FROM numbered r
JOIN (SELECT device_id, seq, i, unnest(range(-5, 6)) AS distance FROM numbered WHERE flagged) f
    ON f.device_id = r.device_id AND f.i + f.distance = r.i
QUALIFY row_number() OVER (PARTITION BY r.seq ORDER BY abs(f.distance), f.seq) = 1

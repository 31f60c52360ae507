SELECT seq, device_id, len(active)::INT AS n_active,
    (len(active) - len(list_intersect(active, expected)))::INT AS n_unpredicted,
    if(n_active = 0, 0, n_unpredicted / n_active) AS raw_score
FROM (
    SELECT seq, device_id, list_distinct(coalesce(active_columns, [])) AS active,
        list_distinct(coalesce(lag(predicted_columns) OVER (PARTITION BY device_id ORDER BY seq), [])) AS expected
    FROM cell_traces
)

WITH labelled AS (
    SELECT parameter_code, anomaly, i < ceil(n * 0.75) AS trains, unnest(range(1, 41)) / 40 AS threshold, EXISTS (
        FROM fault_labels l
        WHERE l.device_id = r.device_id AND event_time BETWEEN starts_at AND greatest(starts_at, ends_at)
    )::INT AS faulty
    FROM numbered r
), judged AS (
    SELECT *, (anomaly >= threshold)::INT AS flagged, (anomaly >= 0.7)::INT AS usual FROM labelled
), candidates AS (
    SELECT parameter_code, count(*) FILTER (trains) AS n_train, count(*) FILTER (NOT trains) AS n_test, threshold,
        coalesce(2 * sum(flagged * faulty) FILTER (trains) / nullif(sum(flagged + faulty) FILTER (trains), 0), 0)
            AS train_f1,
        coalesce(2 * sum(flagged * faulty) FILTER (NOT trains) / nullif(sum(flagged + faulty) FILTER (NOT trains), 0),
            0)
            AS test_f1,
        coalesce(2 * sum(usual * faulty) FILTER (NOT trains) / nullif(sum(usual + faulty) FILTER (NOT trains), 0), 0)
            AS default_test_f1
    FROM judged GROUP BY parameter_code, threshold
)
FROM candidates QUALIFY row_number() OVER (PARTITION BY parameter_code ORDER BY train_f1 DESC, threshold DESC) = 1

WITH connected AS (
    SELECT column_index,
        array_to_string([(coalesce(permanences[i], -1) >= 1000)::INT FOR i IN range(1, 276)], '')::BIT AS mask
    FROM pooler_columns
), inputs AS (
    SELECT season_centre, bucket, array_to_string([list_contains(bits, i)::INT FOR i IN range(275)], '')::BIT AS mask
    FROM input_vectors
), winners AS (
    SELECT season_centre, bucket, column_index, bit_count(inputs.mask & connected.mask)::INT AS overlap
    FROM inputs, connected
    QUALIFY row_number() OVER (PARTITION BY season_centre, bucket ORDER BY overlap DESC, column_index) <= 40
)
SELECT seq, active_columns, min_overlap
FROM usable_readings JOIN (
    SELECT season_centre, bucket, string_agg(column_index, ',' ORDER BY column_index) AS active_columns,
        min(overlap) AS min_overlap
    FROM winners GROUP BY ALL
) USING (season_centre, bucket)

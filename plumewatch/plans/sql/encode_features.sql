SELECT seq, bucket, season_centre, on_bits
FROM usable_readings JOIN (SELECT *, array_to_string(bits, ',') AS on_bits FROM input_vectors)
    USING (season_centre, bucket)

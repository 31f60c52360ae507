SELECT seq, season_centre, array_to_string(bits[1:31], ',') AS on_bits
FROM usable_readings JOIN input_vectors USING (season_centre, bucket)

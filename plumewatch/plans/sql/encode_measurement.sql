SELECT seq, bucket, array_to_string(range(bucket, bucket + 51), ',') AS on_bits FROM usable_readings

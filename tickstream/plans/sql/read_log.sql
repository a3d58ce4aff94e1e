SELECT DISTINCT ON (partition, "offset") partition, "offset", key, value, log_time FROM feed_frames

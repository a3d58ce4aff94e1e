SELECT partition, "offset", strftime(log_time, '%Y-%m-%dT%H:%M:%S.%g UTC') AS key, value
FROM (SELECT DISTINCT ON (partition, "offset") * FROM feed_frames)

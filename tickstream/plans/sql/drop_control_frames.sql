SELECT partition, "offset", key, value
FROM (SELECT DISTINCT ON (partition, "offset") * FROM feed_frames)
WHERE value IS NULL OR NOT (contains(value, '[1010]') OR value = '[1002,1]')

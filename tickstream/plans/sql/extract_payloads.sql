SELECT partition, "offset",
       CASE WHEN strpos(value, '[') > 0
            THEN regexp_replace(substr(value, strpos(value, '[')), '[\x00-\x20]+$', '') END AS payload
FROM (SELECT DISTINCT ON (partition, "offset") * FROM feed_frames)

WITH m AS (
  SELECT partition, "offset",
         regexp_extract(key, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3,6} UTC') AS m
  FROM (SELECT DISTINCT ON (partition, "offset") * FROM feed_frames)
)
SELECT partition, "offset",
       CASE WHEN coalesce(m, '') <> '' THEN
         try_strptime(substr(m, 1, 19), '%Y-%m-%dT%H:%M:%S')
         + to_microseconds(CAST(rpad(regexp_extract(m, '\.([0-9]+) ', 1), 6, '0') AS BIGINT))
       END AS ts
FROM m

WITH m AS (
  SELECT partition, "offset",
         regexp_extract(key, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3} UTC') AS m
  FROM (SELECT DISTINCT ON (partition, "offset") * FROM feed_frames)
),
own AS (
  SELECT partition, "offset",
         CASE WHEN coalesce(m, '') <> '' THEN try_strptime(substr(m, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS own_ts
  FROM m
),
filled AS (
  SELECT partition, "offset", own_ts,
         max(own_ts) OVER (PARTITION BY partition ORDER BY "offset"
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_ts
  FROM own
)
SELECT partition, "offset", coalesce(own_ts, prior_ts) AS ts, own_ts IS NULL AS filled
FROM filled WHERE coalesce(own_ts, prior_ts) IS NOT NULL

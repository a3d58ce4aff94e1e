WITH rec AS (
  SELECT partition, "offset", key AS label,
         CASE WHEN regexp_full_match(key, '[0-9]{4}-[0-9]{2}-[0-9]{2}:[0-9]{4}:[0-9]{2}')
              THEN try_strptime(key, '%Y-%m-%d:%H%M:%S') END AS snap_time
  FROM (SELECT DISTINCT ON (partition, "offset") * FROM window_log)
)
SELECT partition, "offset", label, snap_time, time_bucket(INTERVAL 1 MINUTE, snap_time) AS snap_window_start,
       snap_time IS NOT NULL AS valid
FROM rec

WITH caps AS (
  SELECT partition, "offset", ticker, epoch_ms(CAST(t AS BIGINT)) AS ts, price
  FROM (
    SELECT partition, "offset", key AS ticker,
           TRY_CAST(json_extract_string(value, '$.timeStamp') AS DOUBLE) AS t,
           TRY_CAST(json_extract_string(value, '$.value') AS DOUBLE) AS price
    FROM (SELECT DISTINCT ON (partition, "offset") * FROM capture_log)
    WHERE key IS NOT NULL AND value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
  )
  WHERE t IS NOT NULL AND isfinite(t) AND t = floor(t) AND price IS NOT NULL AND isfinite(price)
),
marked AS (
  SELECT *, time_bucket(INTERVAL 1 MINUTE, ts) AS window_start,
         max(ts) OVER (PARTITION BY partition ORDER BY "offset" ROWS UNBOUNDED PRECEDING) AS stream_time
  FROM caps
)
SELECT ticker, window_start,
       count(*) FILTER (WHERE window_start + INTERVAL 2 MINUTE <= stream_time) AS n_late,
       count(*) FILTER (WHERE window_start + INTERVAL 2 MINUTE > stream_time) > 0
         AND window_start + INTERVAL 2 MINUTE <= (SELECT max(ts) FROM caps) AS emitted
FROM marked GROUP BY ticker, window_start
HAVING count(*) FILTER (WHERE window_start + INTERVAL 2 MINUTE <= stream_time) > 0

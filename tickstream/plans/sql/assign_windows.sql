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
)
SELECT partition, "offset", ticker, ts,
       time_bucket(INTERVAL 1 MINUTE, ts) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, ts) + INTERVAL 1 MINUTE AS window_end
FROM caps

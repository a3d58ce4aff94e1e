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
),
kept AS (
  SELECT * FROM marked
  WHERE window_start + INTERVAL 2 MINUTE > stream_time
    AND window_start + INTERVAL 2 MINUTE <= (SELECT max(ts) FROM caps)
),
wins AS (
  SELECT ticker, window_start + INTERVAL 1 MINUTE AS window_end,
         list({'ts': ts, 'price': price} ORDER BY partition, "offset") AS captures
  FROM kept GROUP BY ticker, window_start
),
closed AS (
  SELECT * FROM wins WHERE window_end + INTERVAL 2 MINUTE <= (SELECT max(window_end) FROM wins)
)
SELECT strftime(window_end, '%Y-%m-%d:%H%M:%S') AS label, window_end AS snap_time, window_end AS snap_window_start,
       map_from_entries(list({'k': ticker, 'v': captures})) AS captures
FROM closed GROUP BY window_end

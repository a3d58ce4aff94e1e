WITH wrec AS (
  SELECT partition, "offset", label, snap_time, ticker, items,
         [{'ts': epoch_ms(TRY_CAST(TRY_CAST(json_extract_string(x, '$.timeStamp') AS DOUBLE) AS BIGINT)),
           'price': TRY_CAST(json_extract_string(x, '$.value') AS DOUBLE)} FOR x IN items] AS captures,
         coalesce(list_bool_and([
           json_type(x) = 'OBJECT'
           AND coalesce(isfinite(TRY_CAST(json_extract_string(x, '$.timeStamp') AS DOUBLE)), false)
           AND TRY_CAST(json_extract_string(x, '$.timeStamp') AS DOUBLE)
               = floor(TRY_CAST(json_extract_string(x, '$.timeStamp') AS DOUBLE))
           AND coalesce(isfinite(TRY_CAST(json_extract_string(x, '$.value') AS DOUBLE)), false)
           FOR x IN items]), true) AS items_ok
  FROM (
    SELECT partition, "offset", key AS label,
           CASE WHEN regexp_full_match(key, '[0-9]{4}-[0-9]{2}-[0-9]{2}:[0-9]{4}:[0-9]{2}')
                THEN try_strptime(key, '%Y-%m-%d:%H%M:%S') END AS snap_time,
           CASE WHEN json_type(value, '$.ticker') = 'VARCHAR' THEN json_extract_string(value, '$.ticker') END AS ticker,
           CASE WHEN json_type(value, '$.captureWindow.captures') = 'ARRAY'
                THEN CAST(json_extract(value, '$.captureWindow.captures') AS JSON[]) END AS items
    FROM (SELECT DISTINCT ON (partition, "offset") * FROM window_log)
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
  )
  WHERE snap_time IS NOT NULL AND ticker IS NOT NULL AND items IS NOT NULL
),
wok AS (SELECT * FROM wrec WHERE items_ok),
marked AS (
  SELECT *, max(snap_time) OVER (PARTITION BY partition ORDER BY "offset" ROWS UNBOUNDED PRECEDING) AS stream_time
  FROM wok
)
SELECT partition, "offset", label, ticker, snap_time, stream_time, CAST(len(items) AS INTEGER) AS n_captures
FROM marked
WHERE time_bucket(INTERVAL 1 MINUTE, snap_time) + INTERVAL 2 MINUTE <= stream_time

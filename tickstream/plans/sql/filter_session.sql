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
specs AS (
  SELECT spec_id, assets, interval_ms, session_date,
         CASE WHEN regexp_full_match(session_start, '[0-9]{2}:[0-9]{2}(:[0-9]{2})?')
                   AND CAST(substr(session_start, 1, 2) AS INT) < 24 AND CAST(substr(session_start, 4, 2) AS INT) < 60
                   AND coalesce(TRY_CAST(substr(session_start, 7, 2) AS INT), 0) < 60
              THEN (CAST(substr(session_start, 1, 2) AS INT) * 3600 + CAST(substr(session_start, 4, 2) AS INT) * 60
                    + coalesce(TRY_CAST(substr(session_start, 7, 2) AS INT), 0)) * 1000 END AS start_ms,
         CASE WHEN regexp_full_match(session_end, '[0-9]{2}:[0-9]{2}(:[0-9]{2})?')
                   AND CAST(substr(session_end, 1, 2) AS INT) < 24 AND CAST(substr(session_end, 4, 2) AS INT) < 60
                   AND coalesce(TRY_CAST(substr(session_end, 7, 2) AS INT), 0) < 60
              THEN (CAST(substr(session_end, 1, 2) AS INT) * 3600 + CAST(substr(session_end, 4, 2) AS INT) * 60
                    + coalesce(TRY_CAST(substr(session_end, 7, 2) AS INT), 0)) * 1000 END AS end_ms
  FROM sample_specs
),
good AS (SELECT * FROM specs WHERE start_ms IS NOT NULL AND end_ms IS NOT NULL AND end_ms > start_ms),
paired AS (
  SELECT g.spec_id, g.assets, g.interval_ms, c.partition, c."offset", c.ticker, c.ts, c.price,
         coalesce(CAST(g.session_date AS TIMESTAMP), date_trunc('day', c.ts)) + to_milliseconds(g.start_ms) AS anchor
  FROM caps c JOIN good g
    ON c.ts >= coalesce(CAST(g.session_date AS TIMESTAMP), date_trunc('day', c.ts)) + to_milliseconds(g.start_ms)
   AND c.ts <  coalesce(CAST(g.session_date AS TIMESTAMP), date_trunc('day', c.ts)) + to_milliseconds(g.end_ms)
)
SELECT spec_id, partition, "offset", ts FROM paired

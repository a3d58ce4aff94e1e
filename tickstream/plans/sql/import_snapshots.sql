WITH srec AS (
  SELECT partition, "offset", hx,
         decode(unhex(substr(hx, 1, length(hx) - 16))) AS label,
         make_timestamp(1000 * CAST(('0x' || right(hx, 16)) AS UBIGINT)::BIGINT) AS snap_window_start,
         value
  FROM (SELECT *, hex(key) AS hx FROM (SELECT DISTINCT ON (partition, "offset") * FROM snapshot_log))
  WHERE octet_length(key) > 8
),
stimed AS (
  SELECT *, CASE WHEN regexp_full_match(label, '[0-9]{4}-[0-9]{2}-[0-9]{2}:[0-9]{4}:[0-9]{2}')
                 THEN try_strptime(label, '%Y-%m-%d:%H%M:%S') END AS snap_time
  FROM srec
),
objs AS (
  SELECT *, TRY_CAST(json_extract(value, '$.capture') AS MAP(VARCHAR, JSON)) AS m
  FROM stimed
  WHERE snap_time IS NOT NULL AND value IS NOT NULL AND json_valid(value)
    AND json_type(value, '$.capture') = 'OBJECT'
),
entries AS (
  SELECT partition, "offset", label, snap_time, snap_window_start,
         [{'k': e.key, 'items': CASE WHEN json_type(e.value) = 'ARRAY' THEN CAST(e.value AS JSON[]) END}
          FOR e IN map_entries(m)] AS es
  FROM objs
),
checked AS (
  SELECT *,
    coalesce(list_bool_and([
      x.items IS NOT NULL AND coalesce(list_bool_and([
        json_type(j) = 'OBJECT'
        AND coalesce(isfinite(TRY_CAST(json_extract_string(j, '$.timeStamp') AS DOUBLE)), false)
        AND TRY_CAST(json_extract_string(j, '$.timeStamp') AS DOUBLE)
            = floor(TRY_CAST(json_extract_string(j, '$.timeStamp') AS DOUBLE))
        AND coalesce(isfinite(TRY_CAST(json_extract_string(j, '$.value') AS DOUBLE)), false)
        FOR j IN x.items]), true)
      FOR x IN es]), true) AS ok
  FROM entries
),
sok AS (
  SELECT partition, "offset", label, snap_time, snap_window_start,
         map_from_entries([{'k': x.k, 'v': [
             {'ts': epoch_ms(TRY_CAST(TRY_CAST(json_extract_string(j, '$.timeStamp') AS DOUBLE) AS BIGINT)),
              'price': TRY_CAST(json_extract_string(j, '$.value') AS DOUBLE)} FOR j IN x.items]}
           FOR x IN es]) AS captures
  FROM checked WHERE ok
)
SELECT partition, "offset", label, snap_time, snap_window_start, captures FROM sok

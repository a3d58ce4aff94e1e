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
)
SELECT partition, "offset", label, snap_window_start, CAST(cardinality(m) AS INTEGER) AS n_assets,
       CAST(coalesce(list_sum([coalesce(json_array_length(v), 0) FOR v IN map_values(m)]), 0) AS BIGINT) AS n_captures
FROM objs

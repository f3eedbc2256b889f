-- Every line classified by the '::' reading, then the digit-run reading.
WITH f AS (
  SELECT path, "offset", line, string_split(line, '::') AS f, regexp_extract_all(line, '[0-9]+') AS d FROM rating_lines
), t AS (
  SELECT *, trim(f[1], E' \t\r') AS u, trim(f[2], E' \t\r') AS i, trim(f[3], E' \t\r') AS r FROM f
), v AS (
  SELECT path, "offset",
    CASE WHEN len(f) >= 3 AND regexp_full_match(u, '[0-9]+') AND regexp_full_match(i, '[0-9]+')
          AND regexp_full_match(r, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
          AND TRY_CAST(u AS BIGINT) IS NOT NULL AND TRY_CAST(i AS BIGINT) IS NOT NULL
         THEN struct_pack(user_id := TRY_CAST(u AS BIGINT), item_id := TRY_CAST(i AS BIGINT), rating := TRY_CAST(r AS DOUBLE)) END AS dl,
    CASE WHEN len(d) >= 3 AND TRY_CAST(d[1] AS BIGINT) IS NOT NULL AND TRY_CAST(d[2] AS BIGINT) IS NOT NULL
          AND TRY_CAST(d[3] AS BIGINT) IS NOT NULL
         THEN struct_pack(user_id := TRY_CAST(d[1] AS BIGINT), item_id := TRY_CAST(d[2] AS BIGINT), rating := CAST(d[3] AS DOUBLE)) END AS dg,
    line
  FROM t
)
SELECT path, "offset",
  CASE WHEN dl IS NOT NULL THEN 'delimited' WHEN dg IS NOT NULL THEN 'digits' ELSE 'bad' END AS status,
  coalesce(dl, dg).user_id AS user_id, coalesce(dl, dg).item_id AS item_id, coalesce(dl, dg).rating AS rating
FROM v

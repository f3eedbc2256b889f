-- Every line read as '::' fields (null values where a field does not parse).
WITH f AS (
  SELECT path, "offset", string_split(line, '::') AS f FROM rating_lines

), t AS (
  SELECT path, "offset", len(f) AS nf, trim(f[1], E' \t\r') AS u, trim(f[2], E' \t\r') AS i,
         trim(f[3], E' \t\r') AS r, trim(f[4], E' \t\r') AS s FROM f
)
SELECT path, "offset",
       CASE WHEN regexp_full_match(u, '[0-9]+') THEN TRY_CAST(u AS BIGINT) END AS user_id,
       CASE WHEN regexp_full_match(i, '[0-9]+') THEN TRY_CAST(i AS BIGINT) END AS item_id,
       CASE WHEN regexp_full_match(r, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(r AS DOUBLE) END AS rating,
       CASE WHEN regexp_full_match(s, '[0-9]+') THEN TRY_CAST(s AS BIGINT) END AS seq
FROM t WHERE nf >= 3

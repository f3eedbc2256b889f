-- Typed rows of imports/ and top-level ratings/*.dat by their first three digit runs.
WITH d AS (
  SELECT path, "offset", regexp_extract_all(line, '[0-9]+') AS d FROM rating_lines
  WHERE path LIKE 'imports/%' OR regexp_matches(path, '^ratings/[^/_.][^/]*\.dat$')
)
SELECT path, "offset", TRY_CAST(d[1] AS BIGINT) AS user_id, TRY_CAST(d[2] AS BIGINT) AS item_id,
       CAST(TRY_CAST(d[3] AS BIGINT) AS DOUBLE) AS rating, CAST(NULL AS BIGINT) AS seq
FROM d

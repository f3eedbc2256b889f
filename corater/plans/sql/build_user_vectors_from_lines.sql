-- User vectors from the batch job's input: greatest digit-run rating per user and item.
WITH d AS (
  SELECT regexp_extract_all(line, '[0-9]+') AS d FROM rating_lines
  WHERE regexp_matches(path, '^ratings/[^/_.][^/]*\.dat$')
), g AS (
  SELECT CAST(d[1] AS BIGINT) AS user_id, CAST(d[2] AS BIGINT) AS item_id, max(CAST(d[3] AS DOUBLE)) AS rating
  FROM d GROUP BY 1, 2
)
SELECT user_id, coalesce(list({'item_id': item_id, 'rating': rating} ORDER BY item_id) FILTER (WHERE rating <> 0), []) AS prefs
FROM g GROUP BY 1

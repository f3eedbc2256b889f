-- The batch job: digit-run parsing of ratings/*.dat, greatest rating per user and item.
WITH d AS (
  SELECT regexp_extract_all(line, '[0-9]+') AS d FROM rating_lines
  WHERE regexp_matches(path, '^ratings/[^/_.][^/]*\.dat$')
), parsed AS (
  SELECT CAST(d[1] AS BIGINT) AS user_id, CAST(d[2] AS BIGINT) AS item_id, CAST(d[3] AS DOUBLE) AS rating FROM d
), prefs AS (
  SELECT user_id, item_id, max(rating) AS rating FROM parsed GROUP BY 1, 2 HAVING max(rating) <> 0
),
cooc AS (SELECT a.item_id, b.item_id AS other_item_id, count(*) AS n FROM prefs a JOIN prefs b USING (user_id) GROUP BY 1, 2),
scores AS (SELECT p.user_id, c.other_item_id AS item_id, sum(p.rating * c.n) AS score
           FROM prefs p JOIN cooc c USING (item_id) GROUP BY 1, 2)
SELECT user_id, CAST(rn AS INTEGER) AS rank, item_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rn FROM scores WHERE score <> 0
) WHERE rn <= 2

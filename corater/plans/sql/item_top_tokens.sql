-- Each item's five most frequent cleaned review tokens.
WITH c AS (SELECT item_id, token, count(*) AS occurrences FROM ({review_tokens}) WHERE token <> '' GROUP BY 1, 2)
SELECT item_id, CAST(rn AS INTEGER) AS rank, token, occurrences FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY occurrences DESC, token) AS rn FROM c
) WHERE rn <= 5

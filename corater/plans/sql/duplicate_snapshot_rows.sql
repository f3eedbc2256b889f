-- Items stored in several matrix rows and whether the rows disagree as sets of cells.
SELECT item_id, count(*) AS rows, count(DISTINCT list_sort(list_distinct(neighbors))) > 1 AS differing
FROM cooc_snapshot GROUP BY 1 HAVING count(*) > 1

-- Typed rows of every readable line of every visible file, with how each was read.
WITH c AS ({validate_rating_lines}), s AS ({all_delimited_lines})
SELECT c.path, c."offset", c.user_id, c.item_id, c.rating, CASE WHEN c.status = 'delimited' THEN s.seq END AS seq,
       c.status AS how
FROM c LEFT JOIN s USING (path, "offset")
WHERE c.status <> 'bad' AND NOT regexp_matches(c.path, '(^|/)[_.]')

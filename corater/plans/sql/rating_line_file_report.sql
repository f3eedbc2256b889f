-- Per file: lines by how they read.
WITH c AS ({validate_rating_lines})
SELECT c.path, count(*) AS lines, count(*) FILTER (WHERE status = 'delimited') AS delimited,
       count(*) FILTER (WHERE status = 'digits') AS digits, count(*) FILTER (WHERE status = 'bad') AS bad,
       count(*) FILTER (WHERE len(l.line) = 0) AS empty
FROM c JOIN rating_lines l USING (path, "offset") GROUP BY 1

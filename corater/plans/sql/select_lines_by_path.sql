-- Lines of files directly in a top folder whose path ends in .dat.
SELECT path, "offset", line FROM rating_lines
WHERE regexp_full_match(path, '.*\.dat') AND len(string_split(path, '/')) = 2

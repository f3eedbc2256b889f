-- One row per review id with its body cleaned by the ordered rules.
SELECT review_id, user_id, item_id, body,
  CASE WHEN body IS NOT NULL THEN trim(
    regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
      lower(body),
      '\b(https?|ftp|file)://[-a-zA-Z0-9+&@#/%?=~_|!:,.;]*[-a-zA-Z0-9+&@#/%=~_|]\b', '', 'g'),
      '[:;]', ' ', 'g'),
      '[[:punct:]](\s+|$)', ' ', 'g'),
      '(^|\s+)[[:punct:]]+(\s+|$)', ' ', 'g'),
      '(^|\s+)[<>,./?!$%^&*()_+-=]', ' ', 'g'),
      '[^\x00-\x80]+', '', 'g'),
      '(^|\s+)\d+(\s+|$)', ' ', 'g'),
      '\s+', ' ', 'g'), ' ') END AS normalized
FROM (SELECT DISTINCT review_id, user_id, item_id, body FROM reviews)

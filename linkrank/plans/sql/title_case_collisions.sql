-- Titles that share a key: NFC form, outer Unicode white space removed, lower case.
WITH parsed AS (
  SELECT nullif(regexp_extract(coalesce(line, ''), '<title>([^\n\r\x{85}\x{2028}\x{2029}]+?)</title>', 1), '') AS title
  FROM wiki_lines
),
titles AS (SELECT DISTINCT title FROM parsed WHERE title IS NOT NULL),
keyed AS (
  SELECT title,
         lower(regexp_replace(nfc_normalize(title),
           '^[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
           '', 'g')) AS norm_key
  FROM titles
)
SELECT norm_key, count(*)::BIGINT AS n_titles, list_sort(list(title)) AS titles
FROM keyed GROUP BY norm_key HAVING count(*) >= 2

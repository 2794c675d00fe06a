-- Pairs of pages that link to each other, the smaller title first, with both link counts.
WITH parsed AS (
  SELECT nullif(regexp_extract(coalesce(line, ''), '<title>([^\n\r\x{85}\x{2028}\x{2029}]+?)</title>', 1), '') AS title,
         nullif(regexp_extract(coalesce(line, ''), '<text[^\n\r\x{85}\x{2028}\x{2029}]*?>([^\n\r\x{85}\x{2028}\x{2029}]+?)</text>', 1), '') AS body
  FROM wiki_lines
),
pages AS (
  SELECT title,
         CASE WHEN body IS NULL THEN []::VARCHAR[]
              ELSE regexp_extract_all(body, '\[\[([^\n\r\x{85}\x{2028}\x{2029}]+?)\]\]', 1) END AS links
  FROM parsed WHERE title IS NOT NULL
),
occ AS (SELECT title AS src, unnest(links) AS dst FROM pages),
edges AS (SELECT src, dst, count(*) AS multiplicity FROM occ GROUP BY src, dst)
SELECT a.src AS page_a, a.dst AS page_b, a.multiplicity::BIGINT AS a_to_b, b.multiplicity::BIGINT AS b_to_a
FROM edges a JOIN edges b ON a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst

-- Titles without links, with their line count and arriving occurrences.
WITH parsed AS (
  SELECT source_file, line_no, line,
         nullif(regexp_extract(coalesce(line, ''), '<title>([^\n\r\x{85}\x{2028}\x{2029}]+?)</title>', 1), '') AS title,
         nullif(regexp_extract(coalesce(line, ''), '<text[^\n\r\x{85}\x{2028}\x{2029}]*?>([^\n\r\x{85}\x{2028}\x{2029}]+?)</text>', 1), '') AS body
  FROM wiki_lines
),
pages AS (
  SELECT source_file, line_no, line, title, body,
         CASE WHEN body IS NULL THEN []::VARCHAR[]
              ELSE regexp_extract_all(body, '\[\[([^\n\r\x{85}\x{2028}\x{2029}]+?)\]\]', 1) END AS links
  FROM parsed WHERE title IS NOT NULL
),
occ AS (SELECT title AS src, unnest(links) AS dst FROM pages),
titles AS (SELECT title, count(*) AS n_lines, sum(len(links)) AS out_degree FROM pages GROUP BY title)
SELECT t.title, t.n_lines::BIGINT AS n_lines,
       (SELECT count(*) FROM occ o WHERE o.dst = t.title)::BIGINT AS in_links
FROM titles t WHERE t.out_degree = 0

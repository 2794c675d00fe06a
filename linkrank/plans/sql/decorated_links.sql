-- Targets with nested markup, alias, anchor or outer white space.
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
titles AS (SELECT title, count(*) AS n_lines, sum(len(links)) AS out_degree FROM pages GROUP BY title),
kinds AS (
  SELECT src, dst,
         CASE WHEN contains(dst, '[[') THEN 'nested'
              WHEN contains(dst, '|') THEN 'alias'
              WHEN contains(dst, '#') THEN 'anchor'
              WHEN regexp_matches(dst, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$') THEN 'padded' END AS kind
  FROM occ
)
SELECT dst AS target, kind, count(*)::BIGINT AS occurrences, count(DISTINCT src)::BIGINT AS linking_pages
FROM kinds WHERE kind IS NOT NULL GROUP BY dst, kind

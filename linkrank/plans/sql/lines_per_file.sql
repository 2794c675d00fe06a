-- Per landed file: rows, documents, titled rows, links, distinct line numbers.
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
)
SELECT p.source_file,
       count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE length(p.line) > 0)::BIGINT AS docs,
       count(p.title)::BIGINT AS titled,
       coalesce(sum(CASE WHEN p.title IS NOT NULL THEN
         CASE WHEN p.body IS NULL THEN 0 ELSE len(regexp_extract_all(p.body, '\[\[([^\n\r\x{85}\x{2028}\x{2029}]+?)\]\]', 1)) END END), 0)::BIGINT AS links,
       count(DISTINCT p.line_no)::BIGINT AS distinct_line_no
FROM parsed p GROUP BY p.source_file

-- Lines without a title, with the reason.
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
SELECT source_file, line_no, line,
       CASE WHEN line IS NULL THEN 'null'
            WHEN length(line) = 0 THEN 'empty'
            WHEN regexp_full_match(line, '[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') THEN 'blank'
            ELSE 'untitled' END AS reason
FROM parsed WHERE title IS NULL

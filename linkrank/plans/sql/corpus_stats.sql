-- One-row profile of the dump and its link graph.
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
SELECT (SELECT count(*) FROM wiki_lines)::BIGINT AS n_rows,
       (SELECT count(*) FILTER (WHERE length(line) > 0) FROM wiki_lines)::BIGINT AS n_docs,
       (SELECT count(*) FROM pages)::BIGINT AS titled_rows,
       (SELECT count(*) FROM titles)::BIGINT AS titles,
       (SELECT count(*) FROM titles WHERE out_degree > 0)::BIGINT AS active,
       (SELECT count(*) FROM occ)::BIGINT AS links,
       (SELECT count(*) FROM occ WHERE dst NOT IN (SELECT title FROM titles))::BIGINT AS missing_links,
       (SELECT count(*) FROM occ WHERE src = dst)::BIGINT AS self_links,
       (SELECT count(*) FROM titles WHERE out_degree > 0
          AND title NOT IN (SELECT dst FROM occ))::BIGINT AS no_inlinks

-- Redirect pages: the declared target, line and link counts, and whether the target is an (active) page.
WITH parsed AS (
  SELECT nullif(regexp_extract(coalesce(line, ''), '<title>([^\n\r\x{85}\x{2028}\x{2029}]+?)</title>', 1), '') AS title,
         nullif(regexp_extract(coalesce(line, ''), '<text[^\n\r\x{85}\x{2028}\x{2029}]*?>([^\n\r\x{85}\x{2028}\x{2029}]+?)</text>', 1), '') AS body,
         nullif(regexp_extract(coalesce(line, ''), '<redirect title="([^"]+)"', 1), '') AS redirect_to
  FROM wiki_lines
),
pages AS (
  SELECT title, redirect_to,
         CASE WHEN body IS NULL THEN []::VARCHAR[]
              ELSE regexp_extract_all(body, '\[\[([^\n\r\x{85}\x{2028}\x{2029}]+?)\]\]', 1) END AS links
  FROM parsed WHERE title IS NOT NULL
),
occ AS (SELECT title AS src, unnest(links) AS dst FROM pages),
titles AS (SELECT title, sum(len(links)) AS out_degree FROM pages GROUP BY title),
arriving AS (SELECT dst, count(*) AS in_links, count(DISTINCT src) AS linking_pages FROM occ GROUP BY dst),
declared AS (
  SELECT title, redirect_to, count(*) AS n_lines FROM pages
  WHERE redirect_to IS NOT NULL GROUP BY title, redirect_to
)
SELECT r.title, r.redirect_to, r.n_lines::BIGINT AS n_lines, t.out_degree::BIGINT AS out_degree,
       coalesce(a.in_links, 0)::BIGINT AS in_links, coalesce(a.linking_pages, 0)::BIGINT AS linking_pages,
       d.title IS NOT NULL AS target_is_page, coalesce(d.out_degree > 0, false) AS target_is_active
FROM declared r
JOIN titles t ON t.title = r.title
LEFT JOIN arriving a ON a.dst = r.title
LEFT JOIN titles d ON d.title = r.redirect_to

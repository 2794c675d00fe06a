-- The 100 highest-ranked content pages.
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
occ AS MATERIALIZED (SELECT title AS src, unnest(links) AS dst FROM pages),
deg AS MATERIALIZED (SELECT src, count(*)::DOUBLE AS d FROM occ GROUP BY src),
n AS (SELECT count(*) FILTER (WHERE length(line) > 0) AS n FROM wiki_lines),
r0 AS (SELECT src AS title, 1.0::DOUBLE / (SELECT n FROM n) AS rank FROM deg),
r1 AS (
  SELECT g.src AS title,
         (1.0::DOUBLE - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(i.inbound, 0.0::DOUBLE) AS rank
  FROM deg g LEFT JOIN (
    SELECT o.dst, sum(p.rank / g2.d) AS inbound
    FROM occ o JOIN r0 p ON p.title = o.src JOIN deg g2 ON g2.src = o.src
    GROUP BY o.dst) i ON i.dst = g.src),
r2 AS (
  SELECT g.src AS title,
         (1.0::DOUBLE - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(i.inbound, 0.0::DOUBLE) AS rank
  FROM deg g LEFT JOIN (
    SELECT o.dst, sum(p.rank / g2.d) AS inbound
    FROM occ o JOIN r1 p ON p.title = o.src JOIN deg g2 ON g2.src = o.src
    GROUP BY o.dst) i ON i.dst = g.src),
r3 AS (
  SELECT g.src AS title,
         (1.0::DOUBLE - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(i.inbound, 0.0::DOUBLE) AS rank
  FROM deg g LEFT JOIN (
    SELECT o.dst, sum(p.rank / g2.d) AS inbound
    FROM occ o JOIN r2 p ON p.title = o.src JOIN deg g2 ON g2.src = o.src
    GROUP BY o.dst) i ON i.dst = g.src),
r4 AS (
  SELECT g.src AS title,
         (1.0::DOUBLE - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(i.inbound, 0.0::DOUBLE) AS rank
  FROM deg g LEFT JOIN (
    SELECT o.dst, sum(p.rank / g2.d) AS inbound
    FROM occ o JOIN r3 p ON p.title = o.src JOIN deg g2 ON g2.src = o.src
    GROUP BY o.dst) i ON i.dst = g.src),
r5 AS (
  SELECT g.src AS title,
         (1.0::DOUBLE - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(i.inbound, 0.0::DOUBLE) AS rank
  FROM deg g LEFT JOIN (
    SELECT o.dst, sum(p.rank / g2.d) AS inbound
    FROM occ o JOIN r4 p ON p.title = o.src JOIN deg g2 ON g2.src = o.src
    GROUP BY o.dst) i ON i.dst = g.src),
r6 AS (
  SELECT g.src AS title,
         (1.0::DOUBLE - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(i.inbound, 0.0::DOUBLE) AS rank
  FROM deg g LEFT JOIN (
    SELECT o.dst, sum(p.rank / g2.d) AS inbound
    FROM occ o JOIN r5 p ON p.title = o.src JOIN deg g2 ON g2.src = o.src
    GROUP BY o.dst) i ON i.dst = g.src),
r7 AS (
  SELECT g.src AS title,
         (1.0::DOUBLE - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(i.inbound, 0.0::DOUBLE) AS rank
  FROM deg g LEFT JOIN (
    SELECT o.dst, sum(p.rank / g2.d) AS inbound
    FROM occ o JOIN r6 p ON p.title = o.src JOIN deg g2 ON g2.src = o.src
    GROUP BY o.dst) i ON i.dst = g.src),
r8 AS (
  SELECT g.src AS title,
         (1.0::DOUBLE - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(i.inbound, 0.0::DOUBLE) AS rank
  FROM deg g LEFT JOIN (
    SELECT o.dst, sum(p.rank / g2.d) AS inbound
    FROM occ o JOIN r7 p ON p.title = o.src JOIN deg g2 ON g2.src = o.src
    GROUP BY o.dst) i ON i.dst = g.src),
r9 AS (
  SELECT g.src AS title,
         (1.0::DOUBLE - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(i.inbound, 0.0::DOUBLE) AS rank
  FROM deg g LEFT JOIN (
    SELECT o.dst, sum(p.rank / g2.d) AS inbound
    FROM occ o JOIN r8 p ON p.title = o.src JOIN deg g2 ON g2.src = o.src
    GROUP BY o.dst) i ON i.dst = g.src),
r10 AS (
  SELECT g.src AS title,
         (1.0::DOUBLE - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(i.inbound, 0.0::DOUBLE) AS rank
  FROM deg g LEFT JOIN (
    SELECT o.dst, sum(p.rank / g2.d) AS inbound
    FROM occ o JOIN r9 p ON p.title = o.src JOIN deg g2 ON g2.src = o.src
    GROUP BY o.dst) i ON i.dst = g.src),
placed AS (
  SELECT r.title, r.rank,
         coalesce(ns.ns_id, 0)::INTEGER AS ns_id, coalesce(ns.canonical, '') AS canonical,
         coalesce(ns.content, true) AS content
  FROM r10 r LEFT JOIN namespaces ns
    ON contains(r.title, ':') AND split_part(r.title, ':', 1) = ns.prefix
)
SELECT (row_number() OVER (ORDER BY CASE WHEN rank = 0 THEN 0.0 ELSE round(rank * pow(10, 9 - floor(log10(abs(rank))))) / pow(10, 9 - floor(log10(abs(rank)))) END DESC, title))::INTEGER AS position, title, rank AS "rank"
FROM placed WHERE content ORDER BY CASE WHEN rank = 0 THEN 0.0 ELSE round(rank * pow(10, 9 - floor(log10(abs(rank))))) / pow(10, 9 - floor(log10(abs(rank)))) END DESC, title LIMIT 100

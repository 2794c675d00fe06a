-- One update of every stored run.
WITH variants AS (
  SELECT run_id, title, links, "rank", iteration, count(*) AS copies
  FROM saved_graph GROUP BY run_id, title, links, "rank", iteration
),
groups AS (
  SELECT run_id, title, sum(copies)::BIGINT AS n_rows,
         bool_or(links IS NULL) AS null_links,
         bool_or("rank" IS NULL OR isnan("rank") OR lower(CAST("rank" AS VARCHAR)) LIKE '%nan%'
                 OR isinf("rank") OR "rank" < 0) AS bad_rank,
         count(*) AS variants,
         any_value(links) AS links, any_value("rank") AS "rank", any_value(iteration) AS iteration
  FROM variants GROUP BY run_id, title
),
clean AS (
  SELECT run_id, title, links, "rank", iteration FROM groups
  WHERE NOT null_links AND NOT bad_rank AND variants = 1
),
occ AS MATERIALIZED (SELECT run_id, title AS src, unnest(links) AS dst FROM clean WHERE len(links) > 0),
deg AS MATERIALIZED (SELECT run_id, src, count(*)::DOUBLE AS d FROM occ GROUP BY run_id, src),
s0 AS (SELECT c.run_id, c.title, c."rank" FROM clean c JOIN deg g ON g.run_id = c.run_id AND g.src = c.title),
s1 AS (
  SELECT g.run_id, g.src AS title,
         (1.0::DOUBLE - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(i.inbound, 0.0::DOUBLE) AS "rank"
  FROM deg g LEFT JOIN (
    SELECT o.run_id, o.dst, sum(p."rank" / g2.d) AS inbound
    FROM occ o JOIN s0 p ON p.run_id = o.run_id AND p.title = o.src
    JOIN deg g2 ON g2.run_id = o.run_id AND g2.src = o.src
    GROUP BY o.run_id, o.dst) i ON i.run_id = g.run_id AND i.dst = g.src)
SELECT s.run_id, s.title, c.links, s."rank", (c.iteration + 1)::INTEGER AS iteration
FROM s1 s JOIN clean c ON c.run_id = s.run_id AND c.title = s.title

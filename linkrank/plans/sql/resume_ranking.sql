-- Every stored run finished to ten updates in total: max(0, 10 - i) more updates for a run stored after i.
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
budget AS (SELECT run_id, greatest(0, 10 - max(iteration))::INTEGER AS b FROM clean GROUP BY run_id),
resumed AS (SELECT c.* FROM clean c JOIN budget u ON u.run_id = c.run_id WHERE u.b > 0),
occ AS MATERIALIZED (SELECT run_id, title AS src, unnest(links) AS dst FROM resumed WHERE len(links) > 0),
deg AS MATERIALIZED (SELECT run_id, src, count(*)::DOUBLE AS d FROM occ GROUP BY run_id, src),
s0 AS (SELECT c.run_id, c.title, c."rank" FROM resumed c JOIN deg g ON g.run_id = c.run_id AND g.src = c.title),
s1 AS (
  SELECT g.run_id, g.src AS title,
         CASE WHEN u.b >= 1
              THEN (1.0::DOUBLE - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(i.inbound, 0.0::DOUBLE)
              ELSE q."rank" END AS "rank"
  FROM deg g JOIN budget u ON u.run_id = g.run_id
  JOIN s0 q ON q.run_id = g.run_id AND q.title = g.src
  LEFT JOIN (
    SELECT o.run_id, o.dst, sum(p."rank" / g2.d) AS inbound
    FROM occ o JOIN s0 p ON p.run_id = o.run_id AND p.title = o.src
    JOIN deg g2 ON g2.run_id = o.run_id AND g2.src = o.src
    GROUP BY o.run_id, o.dst) i ON i.run_id = g.run_id AND i.dst = g.src),
s2 AS (
  SELECT g.run_id, g.src AS title,
         CASE WHEN u.b >= 2
              THEN (1.0::DOUBLE - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(i.inbound, 0.0::DOUBLE)
              ELSE q."rank" END AS "rank"
  FROM deg g JOIN budget u ON u.run_id = g.run_id
  JOIN s1 q ON q.run_id = g.run_id AND q.title = g.src
  LEFT JOIN (
    SELECT o.run_id, o.dst, sum(p."rank" / g2.d) AS inbound
    FROM occ o JOIN s1 p ON p.run_id = o.run_id AND p.title = o.src
    JOIN deg g2 ON g2.run_id = o.run_id AND g2.src = o.src
    GROUP BY o.run_id, o.dst) i ON i.run_id = g.run_id AND i.dst = g.src),
s3 AS (
  SELECT g.run_id, g.src AS title,
         CASE WHEN u.b >= 3
              THEN (1.0::DOUBLE - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(i.inbound, 0.0::DOUBLE)
              ELSE q."rank" END AS "rank"
  FROM deg g JOIN budget u ON u.run_id = g.run_id
  JOIN s2 q ON q.run_id = g.run_id AND q.title = g.src
  LEFT JOIN (
    SELECT o.run_id, o.dst, sum(p."rank" / g2.d) AS inbound
    FROM occ o JOIN s2 p ON p.run_id = o.run_id AND p.title = o.src
    JOIN deg g2 ON g2.run_id = o.run_id AND g2.src = o.src
    GROUP BY o.run_id, o.dst) i ON i.run_id = g.run_id AND i.dst = g.src),
s4 AS (
  SELECT g.run_id, g.src AS title,
         CASE WHEN u.b >= 4
              THEN (1.0::DOUBLE - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(i.inbound, 0.0::DOUBLE)
              ELSE q."rank" END AS "rank"
  FROM deg g JOIN budget u ON u.run_id = g.run_id
  JOIN s3 q ON q.run_id = g.run_id AND q.title = g.src
  LEFT JOIN (
    SELECT o.run_id, o.dst, sum(p."rank" / g2.d) AS inbound
    FROM occ o JOIN s3 p ON p.run_id = o.run_id AND p.title = o.src
    JOIN deg g2 ON g2.run_id = o.run_id AND g2.src = o.src
    GROUP BY o.run_id, o.dst) i ON i.run_id = g.run_id AND i.dst = g.src),
s5 AS (
  SELECT g.run_id, g.src AS title,
         CASE WHEN u.b >= 5
              THEN (1.0::DOUBLE - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(i.inbound, 0.0::DOUBLE)
              ELSE q."rank" END AS "rank"
  FROM deg g JOIN budget u ON u.run_id = g.run_id
  JOIN s4 q ON q.run_id = g.run_id AND q.title = g.src
  LEFT JOIN (
    SELECT o.run_id, o.dst, sum(p."rank" / g2.d) AS inbound
    FROM occ o JOIN s4 p ON p.run_id = o.run_id AND p.title = o.src
    JOIN deg g2 ON g2.run_id = o.run_id AND g2.src = o.src
    GROUP BY o.run_id, o.dst) i ON i.run_id = g.run_id AND i.dst = g.src),
s6 AS (
  SELECT g.run_id, g.src AS title,
         CASE WHEN u.b >= 6
              THEN (1.0::DOUBLE - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(i.inbound, 0.0::DOUBLE)
              ELSE q."rank" END AS "rank"
  FROM deg g JOIN budget u ON u.run_id = g.run_id
  JOIN s5 q ON q.run_id = g.run_id AND q.title = g.src
  LEFT JOIN (
    SELECT o.run_id, o.dst, sum(p."rank" / g2.d) AS inbound
    FROM occ o JOIN s5 p ON p.run_id = o.run_id AND p.title = o.src
    JOIN deg g2 ON g2.run_id = o.run_id AND g2.src = o.src
    GROUP BY o.run_id, o.dst) i ON i.run_id = g.run_id AND i.dst = g.src),
s7 AS (
  SELECT g.run_id, g.src AS title,
         CASE WHEN u.b >= 7
              THEN (1.0::DOUBLE - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(i.inbound, 0.0::DOUBLE)
              ELSE q."rank" END AS "rank"
  FROM deg g JOIN budget u ON u.run_id = g.run_id
  JOIN s6 q ON q.run_id = g.run_id AND q.title = g.src
  LEFT JOIN (
    SELECT o.run_id, o.dst, sum(p."rank" / g2.d) AS inbound
    FROM occ o JOIN s6 p ON p.run_id = o.run_id AND p.title = o.src
    JOIN deg g2 ON g2.run_id = o.run_id AND g2.src = o.src
    GROUP BY o.run_id, o.dst) i ON i.run_id = g.run_id AND i.dst = g.src),
s8 AS (
  SELECT g.run_id, g.src AS title,
         CASE WHEN u.b >= 8
              THEN (1.0::DOUBLE - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(i.inbound, 0.0::DOUBLE)
              ELSE q."rank" END AS "rank"
  FROM deg g JOIN budget u ON u.run_id = g.run_id
  JOIN s7 q ON q.run_id = g.run_id AND q.title = g.src
  LEFT JOIN (
    SELECT o.run_id, o.dst, sum(p."rank" / g2.d) AS inbound
    FROM occ o JOIN s7 p ON p.run_id = o.run_id AND p.title = o.src
    JOIN deg g2 ON g2.run_id = o.run_id AND g2.src = o.src
    GROUP BY o.run_id, o.dst) i ON i.run_id = g.run_id AND i.dst = g.src),
s9 AS (
  SELECT g.run_id, g.src AS title,
         CASE WHEN u.b >= 9
              THEN (1.0::DOUBLE - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(i.inbound, 0.0::DOUBLE)
              ELSE q."rank" END AS "rank"
  FROM deg g JOIN budget u ON u.run_id = g.run_id
  JOIN s8 q ON q.run_id = g.run_id AND q.title = g.src
  LEFT JOIN (
    SELECT o.run_id, o.dst, sum(p."rank" / g2.d) AS inbound
    FROM occ o JOIN s8 p ON p.run_id = o.run_id AND p.title = o.src
    JOIN deg g2 ON g2.run_id = o.run_id AND g2.src = o.src
    GROUP BY o.run_id, o.dst) i ON i.run_id = g.run_id AND i.dst = g.src),
s10 AS (
  SELECT g.run_id, g.src AS title,
         CASE WHEN u.b >= 10
              THEN (1.0::DOUBLE - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(i.inbound, 0.0::DOUBLE)
              ELSE q."rank" END AS "rank"
  FROM deg g JOIN budget u ON u.run_id = g.run_id
  JOIN s9 q ON q.run_id = g.run_id AND q.title = g.src
  LEFT JOIN (
    SELECT o.run_id, o.dst, sum(p."rank" / g2.d) AS inbound
    FROM occ o JOIN s9 p ON p.run_id = o.run_id AND p.title = o.src
    JOIN deg g2 ON g2.run_id = o.run_id AND g2.src = o.src
    GROUP BY o.run_id, o.dst) i ON i.run_id = g.run_id AND i.dst = g.src)
SELECT s.run_id, s.title, c.links, s."rank", (c.iteration + u.b)::INTEGER AS iteration
FROM s10 s JOIN resumed c ON c.run_id = s.run_id AND c.title = s.title
JOIN budget u ON u.run_id = s.run_id
UNION ALL
SELECT c.run_id, c.title, c.links, c."rank", c.iteration
FROM clean c JOIN budget u ON u.run_id = c.run_id WHERE u.b = 0

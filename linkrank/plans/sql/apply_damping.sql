-- The next rank of every page with links.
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
contrib AS (
  SELECT run_id, title AS src, unnest(links) AS dst, "rank" / len(links) AS contribution
  FROM clean WHERE len(links) > 0
),
summed AS (SELECT run_id, dst AS title, sum(contribution) AS inbound FROM contrib GROUP BY run_id, dst)
SELECT c.run_id, c.title, coalesce(s.inbound, 0.0)::DOUBLE AS inbound,
       (1.0::DOUBLE - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(s.inbound, 0.0::DOUBLE) AS "rank"
FROM clean c LEFT JOIN summed s ON s.run_id = c.run_id AND s.title = c.title WHERE len(c.links) > 0

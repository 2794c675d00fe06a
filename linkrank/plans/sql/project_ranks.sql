-- Title and rank of every clean page.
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
)
SELECT run_id, title, "rank" FROM clean

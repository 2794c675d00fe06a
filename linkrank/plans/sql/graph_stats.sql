-- Per run: sizes, link counts, self-links, heaviest out-degree and rank mass.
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
occ AS (SELECT run_id, title AS src, unnest(links) AS dst FROM clean)
SELECT c.run_id, count(*)::BIGINT AS pages,
       count(*) FILTER (WHERE len(c.links) > 0)::BIGINT AS active,
       count(*) FILTER (WHERE len(c.links) = 0)::BIGINT AS dangling,
       sum(len(c.links))::BIGINT AS links,
       coalesce((SELECT count(*) FROM occ o JOIN clean t ON t.run_id = o.run_id AND t.title = o.dst
                 WHERE o.run_id = c.run_id), 0)::BIGINT AS links_to_pages,
       coalesce((SELECT count(*) FROM occ o WHERE o.run_id = c.run_id AND o.src = o.dst), 0)::BIGINT AS self_links,
       max(len(c.links))::BIGINT AS max_out_degree,
       sum(c."rank") AS rank_sum
FROM clean c GROUP BY c.run_id

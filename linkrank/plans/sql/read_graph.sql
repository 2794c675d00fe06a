-- Every stored row as stored.
SELECT run_id, title, links, "rank", iteration FROM saved_graph

-- N: the number of non-empty lines.
SELECT count(*) FILTER (WHERE length(line) > 0)::BIGINT AS n_docs FROM wiki_lines

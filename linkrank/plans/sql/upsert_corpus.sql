-- One row per (source_file, line_no).
SELECT source_file, line_no, any_value(line) AS line FROM wiki_lines GROUP BY source_file, line_no

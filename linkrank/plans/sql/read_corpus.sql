-- Every dump line, a null line read as the empty string.
SELECT source_file, line_no, coalesce(line, '') AS line FROM wiki_lines

-- Dump lines of length above zero, untrimmed.
SELECT source_file, line_no, line FROM wiki_lines WHERE length(line) > 0

-- Per UTC hour of landed_at: listings, distinct files and declared lines, late listings included.
SELECT date_trunc('hour', landed_at AT TIME ZONE 'UTC') AS window_start,
       count(*)::BIGINT AS listings,
       count(DISTINCT source_file)::BIGINT AS files,
       coalesce(sum(line_count), 0)::BIGINT AS declared_lines
FROM dump_files
GROUP BY 1

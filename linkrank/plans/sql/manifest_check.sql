-- The file listing reconciled with the landed lines.
WITH listed AS (
  SELECT source_file, count(*)::BIGINT AS listings, min(landed_at) AS first_landed_at,
         max(line_count)::BIGINT AS declared_lines
  FROM dump_files GROUP BY source_file
),
landed AS (
  SELECT source_file, count(*)::BIGINT AS rows, count(DISTINCT line_no)::BIGINT AS distinct_lines
  FROM wiki_lines GROUP BY source_file
),
joined AS (
  SELECT coalesce(l.source_file, w.source_file) AS source_file,
         coalesce(l.listings, 0)::BIGINT AS listings, l.first_landed_at, l.declared_lines,
         coalesce(w.rows, 0)::BIGINT AS rows, coalesce(w.distinct_lines, 0)::BIGINT AS distinct_lines
  FROM listed l FULL OUTER JOIN landed w ON l.source_file = w.source_file
)
SELECT source_file, listings, first_landed_at, declared_lines, rows, distinct_lines,
       CASE WHEN listings > 0 AND rows = 0 THEN 'missing'
            WHEN listings = 0 AND rows > 0 THEN 'unlisted'
            WHEN distinct_lines < declared_lines THEN 'short'
            WHEN distinct_lines > declared_lines THEN 'long'
            WHEN rows > distinct_lines THEN 'repeated'
            ELSE 'ok' END AS status
FROM joined

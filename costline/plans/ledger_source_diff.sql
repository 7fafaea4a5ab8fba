-- The latest loaded version of each line against the inventory of the source system.
WITH loaded AS (
  SELECT glukid, glaa, glupmj, glupmt FROM gl_lines
  QUALIFY row_number() OVER (PARTITION BY glukid ORDER BY glupmj DESC, glupmt DESC) = 1
), both_sides AS (
  SELECT coalesce(l.glukid, s.glukid) AS glukid, l.glukid IS NOT NULL AS is_loaded, s.glukid IS NOT NULL AS is_source,
         l.glaa AS loaded_amount, s.glaa AS source_amount,
         l.glupmj * 1000000::bigint + l.glupmt AS loaded_at, s.glupmj * 1000000::bigint + s.glupmt AS source_at
  FROM loaded l FULL JOIN gl_inventory s ON l.glukid = s.glukid
), judged AS (
  SELECT *, CASE WHEN NOT is_loaded THEN 'MISSING' WHEN NOT is_source THEN 'DELETED'
                 WHEN source_at > loaded_at THEN 'OUTDATED' WHEN source_at < loaded_at THEN 'AHEAD'
                 WHEN loaded_amount IS DISTINCT FROM source_amount THEN 'CHANGED' END AS status
  FROM both_sides
)
SELECT glukid, status, loaded_amount, source_amount,
       CAST(coalesce(source_amount, 0) - coalesce(loaded_amount, 0) AS decimal(18,2)) AS difference
FROM judged WHERE status IS NOT NULL

-- Weighted flow edges for 2024: all costs to centres, centres to service categories, categories to services.
WITH p2 AS ({{allocate_to_services}}),
r AS (SELECT p.source_occ, c.class AS service_category, c.name AS service_name, p.total_allocated_cost AS v
      FROM p2 p JOIN cost_objects c ON c.object_kind = 'SERVICE' AND c.code = p.destination_psl
      WHERE substr(p.period_id, 1, 4) = '2024')
SELECT 0 AS source_level, 'All costs' AS source_label, 1 AS target_level, source_occ AS target_label,
       sum(v)::DECIMAL(28, 4) AS value FROM r GROUP BY source_occ
UNION ALL SELECT 1, source_occ, 2, service_category, sum(v)::DECIMAL(28, 4) FROM r GROUP BY source_occ, service_category
UNION ALL SELECT 2, service_category, 3, service_name, sum(v)::DECIMAL(28, 4) FROM r
    GROUP BY service_category, service_name

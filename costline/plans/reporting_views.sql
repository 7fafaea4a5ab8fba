-- Monthly service indicators joined to service names and categories.
WITH ind AS ({{service_indicators}})
SELECT i.service_code, i.period_id, CAST(substr(i.period_id, 1, 4) AS INTEGER) AS year, c.name AS service_name,
       c.name_en AS service_name_en, c.class AS service_category, c.class_detail AS service_category_en,
       c.driver AS primary_driver, i.total_attributed_cost, i.actual_revenue, i.service_net_position,
       i.analytical_margin_pct
FROM ind i JOIN cost_objects c ON c.object_kind = 'SERVICE' AND c.code = i.service_code

-- Headline figures for 2024 across all services.
WITH ind AS ({{service_indicators}}),
rows AS (
    SELECT i.* FROM ind i JOIN cost_objects c ON c.object_kind = 'SERVICE' AND c.code = i.service_code
    WHERE substr(i.period_id, 1, 4) = '2024'
),
g AS (
    SELECT coalesce(sum(actual_revenue), 0)::DECIMAL(28, 4) AS revenue,
           coalesce(sum(direct_allocated_cost), 0)::DECIMAL(28, 4) AS direct_cost,
           coalesce(sum(indirect_allocated_cost), 0)::DECIMAL(28, 4) AS indirect_cost,
           coalesce(sum(total_attributed_cost), 0)::DECIMAL(28, 4) AS total_cost,
           count(DISTINCT service_code) AS service_count,
           coalesce(bool_or(direct_allocated_cost < 0 OR indirect_allocated_cost < 0 OR total_attributed_cost < 0), false)
               AS has_negative_cost
    FROM rows
)
SELECT revenue, direct_cost, indirect_cost, total_cost, (revenue - total_cost)::DECIMAL(28, 4) AS net,
       CASE WHEN revenue <> 0 THEN (revenue - total_cost)::DOUBLE / revenue::DOUBLE * 100 ELSE 0 END AS margin_pct,
       service_count, has_negative_cost
FROM g

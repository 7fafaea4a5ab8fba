-- Six series over the twelve latest periods present in the service report view.
WITH ind AS ({{service_indicators}}),
g AS (
    SELECT i.period_id, coalesce(sum(actual_revenue), 0)::DECIMAL(28, 4) AS revenue,
           coalesce(sum(direct_allocated_cost), 0)::DECIMAL(28, 4) AS direct_cost,
           coalesce(sum(indirect_allocated_cost), 0)::DECIMAL(28, 4) AS indirect_cost,
           coalesce(sum(total_attributed_cost), 0)::DECIMAL(28, 4) AS total_cost
    FROM ind i JOIN cost_objects c ON c.object_kind = 'SERVICE' AND c.code = i.service_code
    GROUP BY 1 ORDER BY 1 DESC LIMIT 12
)
SELECT period_id, revenue, direct_cost, indirect_cost, total_cost, (revenue - total_cost)::DECIMAL(28, 4) AS net,
       CASE WHEN revenue <> 0 THEN (revenue - total_cost)::DOUBLE / revenue::DOUBLE * 100 ELSE 0 END AS margin_pct
FROM g

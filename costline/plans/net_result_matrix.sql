-- 2024 net result table: category subtotals in name order, their services by net result, then a total.
WITH s AS ({{service_summary}}),
b AS (SELECT service_category, service_name, coalesce(actual_revenue, 0) AS revenue,
             coalesce(direct_allocated_cost, 0) AS direct_cost, coalesce(indirect_allocated_cost, 0) AS indirect_cost,
             coalesce(service_net_position, 0) AS net, analytical_margin_pct FROM s),
rows AS (
    SELECT 'CATEGORY' AS row_kind, service_category, NULL AS service_name, sum(revenue) AS revenue,
           sum(direct_cost) AS direct_cost, sum(indirect_cost) AS indirect_cost, sum(net) AS net,
           CASE WHEN sum(revenue) <> 0 THEN sum(net)::DOUBLE / sum(revenue)::DOUBLE * 100 ELSE 0 END AS margin_pct,
           0 AS t, 0 AS o
    FROM b GROUP BY service_category
    UNION ALL
    SELECT 'SERVICE', service_category, service_name, revenue, direct_cost, indirect_cost, net, analytical_margin_pct, 0, 1
    FROM b
    UNION ALL
    SELECT 'TOTAL', NULL, NULL, sum(revenue), sum(direct_cost), sum(indirect_cost), sum(net),
           CASE WHEN sum(revenue) <> 0 THEN sum(net)::DOUBLE / sum(revenue)::DOUBLE * 100 ELSE 0 END, 1, 2
    FROM b HAVING count(*) > 0
)
SELECT CAST(row_number() OVER (ORDER BY t, service_category NULLS FIRST, o, net DESC, service_name NULLS FIRST) AS INTEGER)
           AS position,
       row_kind, service_category, service_name, revenue::DECIMAL(28, 4) AS revenue,
       direct_cost::DECIMAL(28, 4) AS direct_cost, indirect_cost::DECIMAL(28, 4) AS indirect_cost,
       net::DECIMAL(28, 4) AS net, margin_pct
FROM rows

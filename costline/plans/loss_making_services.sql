-- Services whose attributed cost exceeds their revenue over all months.
WITH si AS ({{service_indicators}})
SELECT service_code, sum(actual_revenue) AS actual_revenue, sum(total_attributed_cost) AS total_attributed_cost,
       sum(service_net_position) AS service_net_position
FROM si GROUP BY 1 HAVING sum(service_net_position) < 0

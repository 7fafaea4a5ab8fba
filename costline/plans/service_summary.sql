-- One row per service for 2024: seven sums and four ratios recomputed from them.
WITH ind AS ({{service_indicators}}),
rows AS (
    SELECT i.*, c.name AS service_name, c.class AS service_category, c.driver AS primary_driver
    FROM ind i JOIN cost_objects c ON c.object_kind = 'SERVICE' AND c.code = i.service_code
    WHERE substr(i.period_id, 1, 4) = '2024'
),
g AS (
    SELECT service_code, any_value(service_name) AS service_name, any_value(service_category) AS service_category,
           any_value(primary_driver) AS primary_driver,
           sum(direct_allocated_cost)::DECIMAL(28, 4) AS direct_allocated_cost,
           sum(indirect_allocated_cost)::DECIMAL(28, 4) AS indirect_allocated_cost,
           sum(total_attributed_cost)::DECIMAL(28, 4) AS total_attributed_cost,
           sum(actual_revenue)::DECIMAL(28, 4) AS actual_revenue, sum(budgeted_revenue)::DECIMAL(28, 4) AS budgeted_revenue,
           sum(activity_volume)::DECIMAL(28, 4) AS activity_volume,
           sum(service_net_position)::DECIMAL(28, 4) AS service_net_position
    FROM rows GROUP BY service_code
)
SELECT *, CASE WHEN actual_revenue <> 0 THEN service_net_position::DOUBLE / actual_revenue::DOUBLE * 100 END
              AS analytical_margin_pct,
          CASE WHEN total_attributed_cost <> 0 THEN actual_revenue::DOUBLE / total_attributed_cost::DOUBLE END
              AS cost_recovery_ratio,
          CASE WHEN budgeted_revenue <> 0 THEN (actual_revenue - budgeted_revenue)::DOUBLE / budgeted_revenue::DOUBLE * 100 END
              AS revenue_variance_pct,
          CASE WHEN activity_volume <> 0 THEN total_attributed_cost::DOUBLE / activity_volume::DOUBLE END
              AS cost_efficiency_index
FROM g

-- Monthly service profitability: attributed cost, revenue, budget, volume, ratios and YTD achievement.
WITH costs AS ({{service_costs}}),
totals AS ({{service_totals}}),
keys AS (SELECT service_code, period_id FROM costs
         UNION SELECT service_code, period_id FROM totals WHERE actual_revenue IS NOT NULL),
rows AS (
    SELECT k.service_code, k.period_id,
           coalesce(c.direct_allocated_cost, 0)::DECIMAL(28, 4) AS direct_allocated_cost,
           coalesce(c.indirect_allocated_cost, 0)::DECIMAL(28, 4) AS indirect_allocated_cost,
           coalesce(c.total_attributed_cost, 0)::DECIMAL(28, 4) AS total_attributed_cost,
           coalesce(t.actual_revenue, 0)::DECIMAL(28, 4) AS actual_revenue,
           coalesce(t.budgeted_revenue, 0)::DECIMAL(28, 4) AS budgeted_revenue,
           coalesce(t.activity_volume, 0)::DECIMAL(28, 4) AS activity_volume
    FROM keys k LEFT JOIN costs c USING (service_code, period_id) LEFT JOIN totals t USING (service_code, period_id)
),
ytd AS (
    SELECT *, sum(actual_revenue) OVER w AS ytd_r, sum(budgeted_revenue) OVER w AS ytd_b
    FROM rows
    WINDOW w AS (PARTITION BY service_code, substr(period_id, 1, 4) ORDER BY period_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT service_code, period_id, direct_allocated_cost, indirect_allocated_cost, total_attributed_cost, actual_revenue,
       budgeted_revenue, activity_volume,
       (actual_revenue - total_attributed_cost)::DECIMAL(28, 4) AS service_net_position,
       CASE WHEN actual_revenue <> 0 THEN (actual_revenue - total_attributed_cost)::DOUBLE / actual_revenue::DOUBLE * 100 END
           AS analytical_margin_pct,
       CASE WHEN total_attributed_cost <> 0 THEN actual_revenue::DOUBLE / total_attributed_cost::DOUBLE END
           AS cost_recovery_ratio,
       CASE WHEN budgeted_revenue <> 0
            THEN (actual_revenue - budgeted_revenue)::DOUBLE / budgeted_revenue::DOUBLE * 100 END AS revenue_variance_pct,
       CASE WHEN activity_volume <> 0 THEN total_attributed_cost::DOUBLE / activity_volume::DOUBLE END
           AS cost_efficiency_index,
       CASE WHEN ytd_b <> 0 THEN ytd_r::DOUBLE / ytd_b::DOUBLE END AS revenue_budget_achievement_ytd,
       'GBP' AS currency_code
FROM ytd

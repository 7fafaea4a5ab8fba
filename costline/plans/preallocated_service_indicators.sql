-- Service indicators from pre-allocated extracts: direct, indirect, revenue, net, margin and recovery.
WITH facts AS ({{build_view_facts}}),
g AS (
    SELECT service_code, period_id,
           coalesce(sum(amount_base) FILTER (WHERE measure_type = 'DIRECT_ALLOCATION'), 0)::DECIMAL(28, 4) AS d,
           coalesce(sum(amount_base) FILTER (WHERE measure_type = 'INDIRECT_ALLOCATION'), 0)::DECIMAL(28, 4) AS i,
           coalesce(sum(amount_base) FILTER (WHERE measure_type = 'SERVICE_REVENUE'), 0)::DECIMAL(28, 4) AS r
    FROM facts WHERE measure_type IN ('DIRECT_ALLOCATION', 'INDIRECT_ALLOCATION', 'SERVICE_REVENUE') GROUP BY 1, 2
)
SELECT service_code, period_id, d AS direct_allocated_cost, i AS indirect_allocated_cost,
       (d + i)::DECIMAL(28, 4) AS total_attributed_cost, r AS actual_revenue, NULL::DECIMAL(28, 4) AS budgeted_revenue,
       NULL::DECIMAL(28, 4) AS activity_volume, (r - d - i)::DECIMAL(28, 4) AS service_net_position,
       CASE WHEN r <> 0 THEN (r - d - i)::DOUBLE / r::DOUBLE * 100 END AS analytical_margin_pct,
       CASE WHEN d + i <> 0 THEN r::DOUBLE / (d + i)::DOUBLE END AS cost_recovery_ratio,
       NULL::DOUBLE AS revenue_variance_pct, NULL::DOUBLE AS cost_efficiency_index,
       NULL::DOUBLE AS revenue_budget_achievement_ytd, 'GBP' AS currency_code
FROM g

-- Deficit, margin, recovery, indirect-share, shortfall and missing-revenue alerts per service and month.
WITH ind AS ({{service_indicators}}),
ok AS (SELECT * FROM ind WHERE total_attributed_cost IS NOT NULL),
cand AS (
    SELECT service_code, period_id, 'data_quality' AS rule_name, NULL::DOUBLE AS v, 'ALWAYS' AS cmp
    FROM ind WHERE total_attributed_cost IS NULL
    UNION ALL SELECT service_code, period_id, 'missing_revenue', actual_revenue::DOUBLE, 'ALWAYS' FROM ok
        WHERE (actual_revenue IS NULL OR actual_revenue = 0) AND total_attributed_cost > 0
    UNION ALL SELECT service_code, period_id, 'service_deficit', service_net_position::DOUBLE, 'LT0' FROM ok
    UNION ALL SELECT service_code, period_id, 'negative_margin', analytical_margin_pct, 'LT0' FROM ok
    UNION ALL SELECT service_code, period_id, 'low_cost_recovery', cost_recovery_ratio, 'LT' FROM ok
    UNION ALL SELECT service_code, period_id, 'critical_deficit', cost_recovery_ratio, 'LT' FROM ok
    UNION ALL SELECT service_code, period_id, 'high_indirect_share',
                     indirect_allocated_cost::DOUBLE / total_attributed_cost::DOUBLE * 100, 'GT' FROM ok
        WHERE total_attributed_cost > 0
    UNION ALL SELECT service_code, period_id, 'revenue_shortfall', revenue_variance_pct, 'LT' FROM ok
        WHERE budgeted_revenue IS NOT NULL AND budgeted_revenue <> 0
)
SELECT 'PSL' AS entity_type, c.service_code AS entity_code, c.period_id, c.rule_name, c.v AS indicator_value,
       r.threshold_val AS threshold_value, r.severity, r.description
FROM cand c JOIN alert_rules r ON r.rule_name = c.rule_name
WHERE c.cmp = 'ALWAYS' OR (c.cmp = 'GT' AND c.v > r.threshold_val) OR (c.cmp = 'LT' AND c.v < r.threshold_val)
   OR (c.cmp = 'LT0' AND c.v < 0)

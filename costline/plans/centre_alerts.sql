-- Budget, variance, year-to-date and overhead alerts per operational centre and month.
WITH ind AS ({{centre_indicators}}),
cand AS (
    SELECT centre_code, period_id, 'data_quality' AS rule_name, NULL::DOUBLE AS v, 'ALWAYS' AS cmp
    FROM ind WHERE total_occ_cost IS NULL
    UNION ALL SELECT centre_code, period_id, 'cost_overrun', cost_variance_abs::DOUBLE, 'GT' FROM ind
        WHERE total_occ_cost IS NOT NULL AND budget_direct IS NOT NULL AND budget_direct <> 0
    UNION ALL SELECT centre_code, period_id, 'material_variance', cost_variance_pct, 'GT' FROM ind
        WHERE total_occ_cost IS NOT NULL AND budget_direct IS NOT NULL AND budget_direct <> 0
    UNION ALL SELECT centre_code, period_id, 'budget_ahead', budget_consumption_ytd, 'GT' FROM ind
        WHERE total_occ_cost IS NOT NULL AND budget_direct IS NOT NULL AND budget_direct <> 0
    UNION ALL SELECT centre_code, period_id, 'high_overhead', overhead_share_pct, 'GT' FROM ind
        WHERE total_occ_cost IS NOT NULL
)
SELECT 'OCC' AS entity_type, c.centre_code AS entity_code, c.period_id, c.rule_name, c.v AS indicator_value,
       r.threshold_val AS threshold_value, r.severity, r.description
FROM cand c JOIN alert_rules r ON r.rule_name = c.rule_name
WHERE c.cmp = 'ALWAYS' OR (c.cmp = 'GT' AND c.v > r.threshold_val)

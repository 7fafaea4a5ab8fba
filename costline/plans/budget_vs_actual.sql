-- 2024 actual, budget, variance and consumption per centre in long form.
WITH s AS ({{centre_summary}}),
v AS (SELECT centre_code, total_direct_cost::DOUBLE AS a, coalesce(budget_direct, 0)::DOUBLE AS b,
             bool_or(budget_direct IS NOT NULL) OVER () AS any_budget FROM s)
SELECT centre_code, 'actual' AS measure, a AS value FROM v
UNION ALL SELECT centre_code, 'budget', b FROM v WHERE any_budget
UNION ALL SELECT centre_code, 'variance', a - b FROM v WHERE any_budget
UNION ALL SELECT centre_code, 'consumption', CASE WHEN b <> 0 THEN a / b ELSE 0 END FROM v WHERE any_budget

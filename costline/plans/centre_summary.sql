-- One row per known centre for 2024: five sums, variance, overhead share and a plain consumption ratio.
WITH ind AS ({{centre_indicators}}),
g AS (
    SELECT i.centre_code, any_value(c.name) AS centre_name, any_value(c.class) AS tier,
           any_value(c.class_detail) AS centre_type, sum(i.total_direct_cost)::DECIMAL(28, 4) AS total_direct_cost,
           sum(i.allocated_ssc_cost)::DECIMAL(28, 4) AS allocated_ssc_cost,
           sum(i.total_occ_cost)::DECIMAL(28, 4) AS total_occ_cost, sum(i.budget_direct)::DECIMAL(28, 4) AS budget_direct,
           sum(i.cost_variance_abs)::DECIMAL(28, 4) AS cost_variance_abs
    FROM ind i JOIN cost_objects c ON c.object_kind = 'CENTRE' AND c.code = i.centre_code
    WHERE substr(i.period_id, 1, 4) = '2024' GROUP BY i.centre_code
)
SELECT *, CASE WHEN budget_direct <> 0 THEN cost_variance_abs::DOUBLE / budget_direct::DOUBLE * 100 END
              AS cost_variance_pct,
          CASE WHEN total_occ_cost <> 0 THEN allocated_ssc_cost::DOUBLE / total_occ_cost::DOUBLE * 100 END
              AS overhead_share_pct,
          CASE WHEN budget_direct <> 0 THEN total_direct_cost::DOUBLE / budget_direct::DOUBLE END AS budget_consumption_ytd
FROM g

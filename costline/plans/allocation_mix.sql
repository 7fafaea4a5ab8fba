-- 2024 direct and indirect cost per service with percent of total and the category sum of each kind.
WITH s AS ({{service_summary}}),
long AS (
    SELECT service_code, service_category, 'direct' AS cost_kind, direct_allocated_cost AS amount, total_attributed_cost
    FROM s
    UNION ALL
    SELECT service_code, service_category, 'indirect', indirect_allocated_cost, total_attributed_cost FROM s
)
SELECT service_code, service_category, cost_kind, amount,
       CASE WHEN total_attributed_cost <> 0 THEN amount::DOUBLE / total_attributed_cost::DOUBLE * 100 END AS pct,
       (sum(amount) OVER (PARTITION BY service_category, cost_kind))::DECIMAL(28, 4) AS category_amount
FROM long

-- Direct-cost budgets of operational centres, per centre and month.
WITH budgets AS ({{budget_ingestion}})
SELECT b.centre_code, b.period_id, sum(b.amount_base)::DECIMAL(28, 4) AS budget_direct
FROM budgets b
JOIN cost_objects c ON c.object_kind = 'CENTRE' AND c.code = b.centre_code AND c.class = 'OCC'
JOIN cost_objects k ON k.object_kind = 'CATEGORY' AND k.code = b.category_code AND k.class = 'DIRECT_COST'
WHERE b.outcome = 'COST_BUDGET'
GROUP BY 1, 2

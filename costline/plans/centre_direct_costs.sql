-- Posted direct-cost categories of operational centres, per centre and month.
WITH posting AS ({{ledger_posting}})
SELECT p.centre_code, p.period_id, sum(p.amount_base)::DECIMAL(28, 4) AS total_direct_cost
FROM posting p
JOIN cost_objects c ON c.object_kind = 'CENTRE' AND c.code = p.centre_code AND c.class = 'OCC'
JOIN cost_objects k ON k.object_kind = 'CATEGORY' AND k.code = p.category_code AND k.class = 'DIRECT_COST'
WHERE p.outcome = 'ACTUAL'
GROUP BY 1, 2

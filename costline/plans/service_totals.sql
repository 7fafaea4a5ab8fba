-- Revenue, revenue budget and volume per service month present in any source.
WITH posting AS ({{ledger_posting}}),
budgets AS ({{budget_ingestion}}),
activity AS ({{activity_ingestion}}),
rev AS (SELECT service_code, period_id, sum(amount_base)::DECIMAL(28, 4) AS actual_revenue
        FROM posting WHERE outcome = 'REVENUE' GROUP BY 1, 2),
bud AS (SELECT service_code, period_id, sum(amount_base)::DECIMAL(28, 4) AS budgeted_revenue
        FROM budgets WHERE outcome = 'SERVICE_BUDGET' GROUP BY 1, 2),
vol AS (SELECT service_code, period_id, sum(volume_units)::DECIMAL(28, 4) AS activity_volume
        FROM activity WHERE outcome = 'LOADED' GROUP BY 1, 2),
keys AS (SELECT service_code, period_id FROM rev UNION SELECT service_code, period_id FROM bud
         UNION SELECT service_code, period_id FROM vol)
SELECT k.service_code, k.period_id, r.actual_revenue, b.budgeted_revenue, v.activity_volume
FROM keys k LEFT JOIN rev r USING (service_code, period_id) LEFT JOIN bud b USING (service_code, period_id)
LEFT JOIN vol v USING (service_code, period_id)

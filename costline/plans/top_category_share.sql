-- Largest category's share of each operational centre's monthly cost, all categories included.
WITH posting AS ({{ledger_posting}}),
per_cat AS (
    SELECT p.centre_code, p.period_id, p.category_code, sum(p.amount_base) AS amount
    FROM posting p JOIN cost_objects c ON c.object_kind = 'CENTRE' AND c.code = p.centre_code AND c.class = 'OCC'
    WHERE p.outcome = 'ACTUAL' GROUP BY 1, 2, 3
)
SELECT centre_code, period_id,
       CASE WHEN sum(amount) <> 0 THEN max(amount)::DOUBLE / sum(amount)::DOUBLE * 100 END AS top_cost_category_share
FROM per_cat GROUP BY 1, 2

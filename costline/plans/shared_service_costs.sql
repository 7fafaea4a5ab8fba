-- Posted costs of every category on shared service centres, per centre and month.
WITH posting AS ({{ledger_posting}})
SELECT p.centre_code AS ssc_code, p.period_id, sum(p.amount_base)::DECIMAL(28, 4) AS ssc_cost
FROM posting p
JOIN cost_objects c ON c.object_kind = 'CENTRE' AND c.code = p.centre_code AND c.class = 'SSC'
WHERE p.outcome = 'ACTUAL'
GROUP BY 1, 2

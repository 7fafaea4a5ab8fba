-- Per month: cost booked, cost attributed to services, and where the difference went.
WITH posting AS ({{ledger_posting}}),
costs AS (
    SELECT p.period_id, p.centre_code, p.amount_base, c.class AS tier, k.class AS category_type
    FROM posting p
    LEFT JOIN cost_objects c ON c.object_kind = 'CENTRE' AND c.code = p.centre_code
    LEFT JOIN cost_objects k ON k.object_kind = 'CATEGORY' AND k.code = p.category_code
    WHERE p.outcome = 'ACTUAL'
),
services AS ({{service_costs}}),
direct AS ({{centre_direct_costs}}),
budgets AS ({{centre_budgets}}),
overhead AS ({{centre_overhead}}),
p1 AS (SELECT DISTINCT source_code FROM allocation_rules WHERE phase = 1),
p2 AS (SELECT DISTINCT source_code FROM allocation_rules WHERE phase = 2),
kept AS (SELECT centre_code, period_id FROM direct UNION SELECT centre_code, period_id FROM budgets),
booked AS (SELECT period_id, sum(amount_base) AS booked FROM costs GROUP BY 1),
attributed AS (SELECT period_id, sum(total_attributed_cost) AS attributed FROM services GROUP BY 1),
unalloc_ssc AS (SELECT period_id, sum(amount_base) AS v FROM costs
                WHERE tier = 'SSC' AND centre_code NOT IN (SELECT source_code FROM p1) GROUP BY 1),
dropped AS (SELECT o.period_id, sum(o.allocated_ssc_cost) AS v FROM overhead o
            WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.centre_code = o.centre_code AND k.period_id = o.period_id)
            GROUP BY 1),
unalloc_occ AS (SELECT period_id, sum(total_direct_cost) AS v FROM direct
                WHERE centre_code NOT IN (SELECT source_code FROM p2) GROUP BY 1),
other AS (SELECT period_id, sum(amount_base) AS v FROM costs
          WHERE NOT coalesce(tier = 'SSC', false) AND NOT coalesce(tier = 'OCC' AND category_type = 'DIRECT_COST', false)
          GROUP BY 1)
SELECT b.period_id, b.booked::DECIMAL(28, 4) AS booked, coalesce(a.attributed, 0)::DECIMAL(28, 4) AS attributed,
       coalesce(s.v, 0)::DECIMAL(28, 4) AS unallocated_ssc, coalesce(d.v, 0)::DECIMAL(28, 4) AS dropped_overhead,
       coalesce(u.v, 0)::DECIMAL(28, 4) AS unallocated_occ, coalesce(o.v, 0)::DECIMAL(28, 4) AS not_allocated_other,
       (b.booked - coalesce(a.attributed, 0) - coalesce(s.v, 0) - coalesce(d.v, 0) - coalesce(u.v, 0)
        - coalesce(o.v, 0))::DECIMAL(28, 4) AS rounding
FROM booked b LEFT JOIN attributed a USING (period_id) LEFT JOIN unalloc_ssc s USING (period_id)
LEFT JOIN dropped d USING (period_id) LEFT JOIN unalloc_occ u USING (period_id) LEFT JOIN other o USING (period_id)

-- Phase 2: each centre month's direct and received cost spread over services by exact fractions.
WITH direct AS ({{centre_direct_costs}}),
budgets AS ({{centre_budgets}}),
overhead AS ({{centre_overhead}}),
periods AS (
    SELECT coalesce(d.centre_code, b.centre_code) AS centre_code, coalesce(d.period_id, b.period_id) AS period_id,
           coalesce(d.total_direct_cost, 0)::DECIMAL(28, 4) AS direct
    FROM direct d FULL OUTER JOIN budgets b ON d.centre_code = b.centre_code AND d.period_id = b.period_id
),
rules AS (SELECT DISTINCT source_code, destination_code, driver_code, allocation_pct FROM allocation_rules WHERE phase = 2)
SELECT r.source_code AS source_occ, r.destination_code AS destination_psl, p.period_id, r.driver_code, r.allocation_pct,
       round(p.direct * (r.allocation_pct / 100)::DECIMAL(9, 6), 4)::DECIMAL(28, 4) AS direct_allocated_cost,
       round(coalesce(o.allocated_ssc_cost, 0)::DECIMAL(28, 4) * (r.allocation_pct / 100)::DECIMAL(9, 6), 4)
           ::DECIMAL(28, 4) AS indirect_allocated_cost,
       (round(p.direct * (r.allocation_pct / 100)::DECIMAL(9, 6), 4)
        + round(coalesce(o.allocated_ssc_cost, 0)::DECIMAL(28, 4) * (r.allocation_pct / 100)::DECIMAL(9, 6), 4))
           ::DECIMAL(28, 4) AS total_allocated_cost,
       'GBP' AS currency_code
FROM periods p
JOIN rules r ON r.source_code = p.centre_code
LEFT JOIN overhead o ON o.centre_code = p.centre_code AND o.period_id = p.period_id

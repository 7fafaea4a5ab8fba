-- Monthly centre indicators: direct cost, budget, received overhead, variances, shares and YTD consumption.
WITH direct AS ({{centre_direct_costs}}),
budgets AS ({{centre_budgets}}),
overhead AS ({{centre_overhead}}),
share AS ({{top_category_share}}),
rows AS (
    SELECT coalesce(d.centre_code, b.centre_code) AS centre_code, coalesce(d.period_id, b.period_id) AS period_id,
           coalesce(d.total_direct_cost, 0)::DECIMAL(28, 4) AS total_direct_cost,
           coalesce(b.budget_direct, 0)::DECIMAL(28, 4) AS budget_direct
    FROM direct d FULL OUTER JOIN budgets b ON d.centre_code = b.centre_code AND d.period_id = b.period_id
),
full_rows AS (
    SELECT r.*, coalesce(o.allocated_ssc_cost, 0)::DECIMAL(28, 4) AS allocated_ssc_cost,
           coalesce(s.top_cost_category_share, 0)::DOUBLE AS top_cost_category_share,
           sum(r.total_direct_cost) OVER w AS ytd_d, sum(r.budget_direct) OVER w AS ytd_b
    FROM rows r
    LEFT JOIN overhead o USING (centre_code, period_id) LEFT JOIN share s USING (centre_code, period_id)
    WINDOW w AS (PARTITION BY r.centre_code, substr(r.period_id, 1, 4) ORDER BY r.period_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT centre_code, period_id, total_direct_cost, budget_direct, allocated_ssc_cost,
       (total_direct_cost + allocated_ssc_cost)::DECIMAL(28, 4) AS total_occ_cost,
       (total_direct_cost - budget_direct)::DECIMAL(28, 4) AS cost_variance_abs,
       CASE WHEN budget_direct <> 0 THEN (total_direct_cost - budget_direct)::DOUBLE / budget_direct::DOUBLE * 100 END
           AS cost_variance_pct,
       CASE WHEN total_direct_cost + allocated_ssc_cost <> 0
            THEN allocated_ssc_cost::DOUBLE / (total_direct_cost + allocated_ssc_cost)::DOUBLE * 100 END
           AS overhead_share_pct,
       top_cost_category_share,
       CASE WHEN ytd_b <> 0 THEN ytd_d::DOUBLE / ytd_b::DOUBLE END AS budget_consumption_ytd,
       'GBP' AS currency_code
FROM full_rows

-- Running direct cost over running budget per centre, restarting each January.
WITH direct AS ({{centre_direct_costs}}),
budgets AS ({{centre_budgets}}),
rows AS (
    SELECT coalesce(d.centre_code, b.centre_code) AS centre_code, coalesce(d.period_id, b.period_id) AS period_id,
           coalesce(d.total_direct_cost, 0) AS dc, coalesce(b.budget_direct, 0) AS bd
    FROM direct d FULL OUTER JOIN budgets b ON d.centre_code = b.centre_code AND d.period_id = b.period_id
),
ytd AS (
    SELECT centre_code, period_id, sum(dc) OVER w AS actual_ytd, sum(bd) OVER w AS budget_ytd FROM rows
    WINDOW w AS (PARTITION BY centre_code, substr(period_id, 1, 4) ORDER BY period_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT centre_code, period_id, actual_ytd::DECIMAL(28, 4) AS actual_ytd, budget_ytd::DECIMAL(28, 4) AS budget_ytd,
       CASE WHEN budget_ytd <> 0 THEN actual_ytd::DOUBLE / budget_ytd::DOUBLE END AS budget_consumption_ytd
FROM ytd

-- Running revenue over running revenue budget per service, restarting each January.
WITH ind AS ({{service_indicators}}),
ytd AS (
    SELECT service_code, period_id, sum(coalesce(actual_revenue, 0)) OVER w AS r,
           sum(coalesce(budgeted_revenue, 0)) OVER w AS b
    FROM ind
    WINDOW w AS (PARTITION BY service_code, substr(period_id, 1, 4) ORDER BY period_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT service_code, period_id, r::DECIMAL(28, 4) AS actual_revenue_ytd, b::DECIMAL(28, 4) AS budget_revenue_ytd,
       CASE WHEN b <> 0 THEN r::DOUBLE / b::DOUBLE END AS revenue_budget_achievement_ytd
FROM ytd

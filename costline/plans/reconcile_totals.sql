-- Per extract year: revenue facts total, revenue tree root and indicator revenue, and whether they agree.
WITH rev AS ({{_revenue_facts}}),
ind AS ({{preallocated_service_indicators}}),
kpi AS (SELECT reporting_year, sum(amount_base)::DECIMAL(28, 4) AS kpi_revenue FROM rev GROUP BY 1),
tree AS (SELECT reporting_year, sum(amount_base)::DECIMAL(28, 4) AS tree_revenue FROM rev GROUP BY 1),
ir AS (SELECT CAST(substr(period_id, 1, 4) AS INTEGER) AS reporting_year,
              sum(actual_revenue)::DECIMAL(28, 4) AS indicator_revenue FROM ind GROUP BY 1)
SELECT k.reporting_year, k.kpi_revenue, t.tree_revenue, i.indicator_revenue,
       (k.kpi_revenue - t.tree_revenue)::DECIMAL(28, 4) AS difference,
       coalesce(abs(k.kpi_revenue - coalesce(t.tree_revenue, 0)) <= 0.01
                AND abs(k.kpi_revenue - coalesce(i.indicator_revenue, 0)) <= 0.01, false) AS agrees
FROM kpi k LEFT JOIN tree t USING (reporting_year) LEFT JOIN ir i USING (reporting_year)

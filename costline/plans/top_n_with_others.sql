-- Top five 2024 revenue services by name, plus one remainder row when members remain.
WITH rev AS ({{_revenue_facts}}),
totals AS (
    SELECT coalesce(nullif({{strip:service_name}}, ''), 'Not specified') AS label, sum(amount_base)::DECIMAL(28, 4) AS value
    FROM rev WHERE reporting_year = 2024 GROUP BY 1
),
ranked AS (SELECT *, row_number() OVER (ORDER BY value DESC, label) AS rk FROM totals)
SELECT CAST(rk AS INTEGER) AS rank, label, value, false AS is_other FROM ranked WHERE rk <= 5
UNION ALL
SELECT 6, 'Others', sum(value)::DECIMAL(28, 4), true FROM ranked WHERE rk > 5 HAVING count(*) > 0

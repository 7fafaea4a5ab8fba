-- Each product's share of its category's 2024 extract revenue.
WITH rev AS ({{_revenue_facts}}),
g AS (SELECT service_category, service_name, sum(amount_base)::DECIMAL(28, 4) AS revenue
      FROM rev WHERE reporting_year = 2024 GROUP BY 1, 2)
SELECT service_category, service_name, revenue, (sum(revenue) OVER (PARTITION BY service_category))::DECIMAL(28, 4)
           AS category_revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY service_category) <> 0
            THEN revenue::DOUBLE / (sum(revenue) OVER (PARTITION BY service_category))::DOUBLE * 100 END AS share_pct
FROM g

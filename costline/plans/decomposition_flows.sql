-- Flow edges from 'Revenue' to 2024 categories and from categories to services, widths floored at zero.
WITH rev AS ({{_revenue_facts}}),
r AS (SELECT coalesce(nullif({{strip:service_category}}, ''), 'Not specified') AS l1,
             coalesce(nullif({{strip:service_name}}, ''), 'Not specified') AS l2, amount_base AS v
      FROM rev WHERE reporting_year = 2024),
e AS (
    SELECT 0 AS source_level, 'Revenue' AS source_label, 1 AS target_level, l1 AS target_label,
           sum(v)::DECIMAL(28, 4) AS signed_value FROM r GROUP BY l1
    UNION ALL
    SELECT 1, l1, 2, l2, sum(v)::DECIMAL(28, 4) FROM r GROUP BY l1, l2
)
SELECT source_level, source_label, target_level, target_label, signed_value,
       greatest(signed_value, 0)::DECIMAL(28, 4) AS width
FROM e

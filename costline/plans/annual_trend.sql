-- Yearly net result by service category up to 2024; one top-six set for the whole window, the rest as Others.
WITH v AS ({{reporting_views}}),
rows AS (
    SELECT v.year AS reporting_year, coalesce(nullif({{strip:v.service_category}}, ''), 'Not specified') AS member,
           v.service_net_position AS x
    FROM v WHERE v.year <= 2024
),
top AS (
    SELECT member FROM (
        SELECT member, row_number() OVER (ORDER BY sum(x) DESC, member) AS rk FROM rows GROUP BY member
    ) WHERE rk <= 6
)
SELECT reporting_year, CASE WHEN t.member IS NULL THEN 'Others' ELSE r.member END AS member,
       t.member IS NULL AS is_other, sum(x)::DECIMAL(28, 4) AS value
FROM rows r LEFT JOIN top t ON t.member = r.member
GROUP BY 1, 2, 3

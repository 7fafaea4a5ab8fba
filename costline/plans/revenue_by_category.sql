-- 2024 extract revenue per service category, positive totals only.
WITH facts AS ({{build_view_facts}}),
services AS ({{conform_services}}),
rev AS (
    SELECT s.category_name AS service_category, f.amount_base
    FROM facts f JOIN services s ON s.service_code = f.service_code
    WHERE f.measure_type = 'SERVICE_REVENUE' AND f.reporting_year = 2024
)
SELECT service_category, sum(amount_base)::DECIMAL(28, 4) AS revenue FROM rev GROUP BY 1 HAVING sum(amount_base) > 0

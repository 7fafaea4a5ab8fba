-- Extract revenue facts with their conformed service names and categories.
WITH facts AS ({{build_view_facts}}),
services AS ({{conform_services}})
SELECT f.reporting_year, f.service_code, s.category_name AS service_category, s.service_name, f.amount_base
FROM facts f JOIN (SELECT DISTINCT service_code, category_name, service_name FROM services) s
  ON s.service_code = f.service_code
WHERE f.measure_type = 'SERVICE_REVENUE'

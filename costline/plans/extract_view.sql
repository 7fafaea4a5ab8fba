-- Revenue extract rows of category 'Terminaux' for 2020 to 2022.
WITH parsed AS ({{parse_view_rows}})
SELECT measure_type, reporting_year, service_category, source_service_name, account, source_cost_centre_code,
       round(amount_source * 1, 4)::DECIMAL(18, 4) AS amount_source, source_currency
FROM parsed
WHERE measure_type = 'SERVICE_REVENUE' AND reporting_year BETWEEN 2020 AND 2022 AND service_category = 'Terminaux'

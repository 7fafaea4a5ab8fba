-- Complete extract rows summed to each measure's grain; costs made positive row by row, revenue signed.
WITH parsed AS ({{parse_view_rows}}),
complete AS (
    SELECT * FROM parsed
    WHERE reporting_year IS NOT NULL AND amount_source IS NOT NULL
      AND NOT (measure_type = 'DIRECT_ALLOCATION' AND (source_cost_centre_code = '' OR source_service_name = ''))
      AND NOT (measure_type IN ('INDIRECT_ALLOCATION', 'SERVICE_REVENUE') AND source_service_name = '')
      AND NOT (measure_type = 'COST_CENTRE_COST' AND source_cost_centre_code = '')
),
shaped AS (
    SELECT measure_type, reporting_year, source_currency,
           CASE WHEN measure_type IN ('DIRECT_ALLOCATION', 'COST_CENTRE_COST') THEN source_cost_centre_code ELSE '' END
               AS source_cost_centre_code,
           CASE WHEN measure_type = 'COST_CENTRE_COST' THEN source_cost_centre_name ELSE '' END AS source_cost_centre_name,
           CASE WHEN measure_type = 'COST_CENTRE_COST' THEN family ELSE '' END AS family,
           CASE WHEN measure_type = 'COST_CENTRE_COST' THEN subfamily ELSE '' END AS subfamily,
           CASE WHEN measure_type = 'COST_CENTRE_COST' THEN ''
                WHEN service_category = '' THEN 'Uncategorised' ELSE service_category END AS service_category,
           CASE WHEN measure_type = 'COST_CENTRE_COST' THEN '' ELSE source_service_name END AS source_service_name,
           CASE WHEN measure_type = 'SERVICE_REVENUE' THEN account ELSE '' END AS account,
           CASE WHEN measure_type = 'SERVICE_REVENUE' THEN amount_source ELSE abs(amount_source) END AS amount
    FROM complete
)
SELECT measure_type, reporting_year, source_currency, source_cost_centre_code, source_cost_centre_name, family,
       subfamily, service_category, source_service_name, account, sum(amount)::DECIMAL(28, 4) AS amount_source,
       count(*) AS source_rows
FROM shaped GROUP BY ALL

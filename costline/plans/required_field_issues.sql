-- Per measure and required field: rows dropped for lacking it.
WITH parsed AS ({{parse_view_rows}}),
missing AS (
    SELECT measure_type, 'reporting_year' AS field FROM parsed WHERE reporting_year IS NULL
    UNION ALL SELECT measure_type, 'amount_source' FROM parsed WHERE amount_source IS NULL
    UNION ALL SELECT measure_type, 'source_cost_centre_code' FROM parsed
        WHERE measure_type IN ('DIRECT_ALLOCATION', 'COST_CENTRE_COST') AND source_cost_centre_code = ''
    UNION ALL SELECT measure_type, 'source_service_name' FROM parsed
        WHERE measure_type IN ('DIRECT_ALLOCATION', 'INDIRECT_ALLOCATION', 'SERVICE_REVENUE') AND source_service_name = ''
)
SELECT measure_type, field, count(*) AS missing_rows, 'WARNING' AS severity FROM missing GROUP BY 1, 2

-- Sorted choices for report filters: years, periods, categories and the services of 'Terminaux'.
WITH v AS ({{reporting_views}}),
opts AS (
    SELECT DISTINCT option_kind, value FROM (
        SELECT 'YEAR' AS option_kind, CAST(year AS VARCHAR) AS value FROM v
        UNION ALL SELECT 'PERIOD', period_id FROM v
        UNION ALL SELECT 'CATEGORY', service_category FROM v
        UNION ALL SELECT 'SERVICE', service_name FROM v WHERE service_category = 'Terminaux'
    ) WHERE value IS NOT NULL
)
SELECT option_kind, value, CAST(row_number() OVER (PARTITION BY option_kind ORDER BY value) AS INTEGER) AS position
FROM opts

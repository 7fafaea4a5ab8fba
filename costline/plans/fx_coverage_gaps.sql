-- Extract years and currencies without a usable annual rate.
WITH conv AS ({{convert_annual}})
SELECT reporting_year, source_currency FROM conv WHERE status = 'FX_RATE_MISSING'

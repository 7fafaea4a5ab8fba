-- Annual average rate to GBP for each extract year and currency.
WITH parsed AS ({{parse_view_rows}}),
avg_rates AS ({{fx_annual_average}}),
probes AS (SELECT DISTINCT reporting_year, source_currency FROM parsed WHERE reporting_year IS NOT NULL),
j AS (
    SELECT p.*, CASE WHEN p.source_currency = 'GBP' THEN 1::DECIMAL(18, 10) ELSE a.average_rate END AS rate,
           CASE WHEN p.source_currency = 'GBP' THEN 'IDENTITY' ELSE 'ANNUAL_AVERAGE[' || a.providers || ']' END AS prov
    FROM probes p LEFT JOIN avg_rates a
      ON a.from_currency = p.source_currency AND a.to_currency = 'GBP' AND a.year = p.reporting_year
)
SELECT reporting_year, source_currency, rate, make_date(reporting_year, 12, 31) AS rate_date,
       CASE WHEN rate IS NOT NULL THEN prov END AS provider,
       CASE WHEN rate IS NULL THEN 'FX_RATE_MISSING' ELSE 'OK' END AS status
FROM j

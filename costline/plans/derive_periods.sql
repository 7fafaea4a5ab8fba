-- Configured months 2018-01..2025-12 and one annual period per extract year.
WITH parsed AS ({{parse_view_rows}})
SELECT strftime(d, '%Y-%m') AS period_id, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       'MONTH' AS granularity, strftime(d, '%b %Y') AS label, last_day(d) AS period_end_date, false AS is_closed
FROM (SELECT CAST(unnest(generate_series(DATE '2018-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS d)
UNION ALL
SELECT CAST(reporting_year AS VARCHAR) || '-ANNUAL', reporting_year, NULL, 'YEAR', 'Annual ' || reporting_year,
       make_date(reporting_year, 12, 31), true
FROM (SELECT DISTINCT reporting_year FROM parsed WHERE reporting_year IS NOT NULL)

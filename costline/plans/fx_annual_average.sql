-- Yearly unweighted mean rate per pair over all dates and providers, with estimation flag and provider list.
WITH rates AS ({{fx_rate_load}})
SELECT from_currency, to_currency, year(rate_date)::INTEGER AS year,
       round(avg(rate), 10)::DECIMAL(18, 10) AS average_rate, count(*) AS observations,
       bool_or(is_estimated) AS is_estimated, array_to_string(list_sort(list_distinct(list(provider))), ',') AS providers,
       make_date(year(rate_date)::INTEGER, 12, 31) AS rate_date
FROM rates GROUP BY 1, 2, 3

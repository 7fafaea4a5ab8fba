-- 2024 centre cost from extracts by family and subfamily.
WITH norm AS ({{normalise_measure}}),
fp AS ({{fingerprint_facts}}),
conv AS ({{convert_annual}}),
facts AS (
    SELECT n.*, round(n.amount_source::DECIMAL(28, 4) * x.rate, 4)::DECIMAL(28, 4) AS amount_base
    FROM norm n
    JOIN fp f USING (measure_type, reporting_year, source_currency, source_cost_centre_code, source_cost_centre_name,
                     family, subfamily, service_category, source_service_name, account)
    LEFT JOIN conv x ON x.reporting_year = n.reporting_year AND x.source_currency = n.source_currency
    WHERE NOT f.is_repeat AND NOT EXISTS (SELECT 1 FROM conv WHERE status = 'FX_RATE_MISSING')
)
SELECT family, CASE WHEN subfamily = '' THEN 'Not specified' ELSE subfamily END AS subfamily,
       sum(amount_base)::DECIMAL(28, 4) AS amount, count(*) AS facts
FROM facts WHERE measure_type = 'COST_CENTRE_COST' AND family <> '' AND reporting_year = 2024 GROUP BY 1, 2

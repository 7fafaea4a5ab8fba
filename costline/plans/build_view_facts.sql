-- Normalised extract facts with internal codes, English labels, annual FX and lineage.
WITH norm AS ({{normalise_measure}}),
fp AS ({{fingerprint_facts}}),
centres AS ({{conform_centres}}),
services AS ({{conform_services}}),
labels AS ({{translate_labels}}),
conv AS ({{convert_annual}}),
facts AS (
    SELECT n.*, f.fingerprint FROM norm n JOIN fp f
      USING (measure_type, reporting_year, source_currency, source_cost_centre_code, source_cost_centre_name, family,
             subfamily, service_category, source_service_name, account)
    WHERE NOT f.is_repeat
)
SELECT f.measure_type, f.fingerprint, f.reporting_year, CAST(f.reporting_year AS VARCHAR) || '-ANNUAL' AS period_id,
       CASE WHEN f.measure_type = 'INDIRECT_ALLOCATION' THEN 'POOL-INDIRECT'
            WHEN f.measure_type = 'SERVICE_REVENUE' THEN NULL ELSE c.centre_code END AS centre_code,
       CASE WHEN f.measure_type <> 'COST_CENTRE_COST' THEN s.service_code END AS service_code,
       lf.label_en AS family_en, ls.label_en AS subfamily_en, la.label_en AS account_en,
       f.amount_source, f.source_currency, x.rate AS fx_rate, x.provider AS fx_provider,
       round(f.amount_source::DECIMAL(28, 4) * x.rate, 4)::DECIMAL(28, 4) AS amount_base, 'GBP' AS base_currency
FROM facts f
LEFT JOIN centres c ON c.source_cost_centre_code = f.source_cost_centre_code
     AND f.measure_type IN ('DIRECT_ALLOCATION', 'COST_CENTRE_COST')
LEFT JOIN services s ON s.service_category = f.service_category AND s.source_service_name = f.source_service_name
LEFT JOIN labels lf ON lf.kind = 'FAMILY' AND lf.value = f.family
LEFT JOIN labels ls ON ls.kind = 'SUBFAMILY' AND ls.value = f.subfamily
LEFT JOIN labels la ON la.kind = 'ACCOUNT' AND la.value = f.account
LEFT JOIN conv x ON x.reporting_year = f.reporting_year AND x.source_currency = f.source_currency
WHERE NOT EXISTS (SELECT 1 FROM conv WHERE status = 'FX_RATE_MISSING')

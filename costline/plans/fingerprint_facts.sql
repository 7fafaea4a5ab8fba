-- Fingerprint of each normalised extract fact; repeats after the first in key order are flagged.
WITH norm AS ({{normalise_measure}}),
fp AS (
    SELECT *, sha256(concat_ws('|', measure_type, CAST(reporting_year AS VARCHAR), source_cost_centre_code,
                                source_cost_centre_name, service_category, source_service_name,
                                CAST(amount_source AS VARCHAR), account, family, subfamily, source_currency))
               AS fingerprint
    FROM norm
)
SELECT measure_type, reporting_year, source_currency, source_cost_centre_code, source_cost_centre_name, family,
       subfamily, service_category, source_service_name, account, fingerprint,
       row_number() OVER (PARTITION BY measure_type, fingerprint
                          ORDER BY reporting_year, source_currency, source_cost_centre_code, source_cost_centre_name,
                                   family, subfamily, service_category, source_service_name, account) > 1 AS is_repeat
FROM fp

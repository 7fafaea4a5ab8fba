-- Posting of every kept actuals line: mapped, converted and routed, or rejected with its first failing reason.
WITH rules AS ({{mapping_rule_load}}),
rates AS ({{fx_rate_load}}),
points AS (
    SELECT currency, rate_date, rate FROM (
        SELECT from_currency AS currency, rate_date, rate,
               row_number() OVER (PARTITION BY from_currency, rate_date ORDER BY loaded_at DESC, provider ASC) AS rn
        FROM rates WHERE to_currency = 'GBP' AND from_currency <> 'GBP'
    ) WHERE rn = 1
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY glukid ORDER BY glupmj DESC, glupmt DESC) AS rn
        FROM gl_lines WHERE {{strip:gllt}} = 'AA'
    ) WHERE rn = 1 AND gldgj > 0 AND glaa IS NOT NULL
),
lines AS (
    SELECT glukid,
           coalesce({{strip:glco}}, '') AS company_code,
           coalesce({{strip:glmcu}}, '') AS business_unit,
           coalesce({{strip:globj}}, '') AS object_account,
           coalesce({{strip:glsub}}, '') AS subsidiary,
           (make_date(1900 + gldgj // 1000, 1, 1) + to_days(CAST(gldgj % 1000 - 1 AS INTEGER)))::DATE AS transaction_date,
           glaa,
           coalesce(nullif(upper({{strip:glcrcd}}), ''), 'GBP') AS currency
    FROM latest
),
account AS (
    SELECT * FROM (
        SELECT l.glukid, r.target_code AS category_code, r.target_nature, r.sign_multiplier,
               row_number() OVER (PARTITION BY l.glukid ORDER BY (r.company_code <> '*') DESC,
                                  (r.subsidiary <> '*') DESC, r.valid_from DESC NULLS LAST, r.line_no DESC) AS rn
        FROM lines l JOIN rules r
          ON r.rule_kind = 'ACCOUNT' AND r.source_system = 'ERP_GL' AND r.object_account = l.object_account
         AND r.company_code IN (l.company_code, '*') AND r.subsidiary IN (l.subsidiary, '*')
         AND (r.valid_from IS NULL OR r.valid_from <= l.transaction_date)
         AND (r.valid_to IS NULL OR r.valid_to >= l.transaction_date)
    ) WHERE rn = 1
),
centre AS (
    SELECT * FROM (
        SELECT l.glukid, r.target_code AS centre_code,
               row_number() OVER (PARTITION BY l.glukid ORDER BY (r.company_code <> '*') DESC,
                                  r.valid_from DESC NULLS LAST, r.line_no DESC) AS rn
        FROM lines l JOIN rules r
          ON r.rule_kind = 'CENTRE' AND r.source_system = 'ERP_GL' AND r.business_unit = l.business_unit
         AND r.company_code IN (l.company_code, '*')
         AND (r.valid_from IS NULL OR r.valid_from <= l.transaction_date)
         AND (r.valid_to IS NULL OR r.valid_to >= l.transaction_date)
    ) WHERE rn = 1
),
service AS (
    SELECT * FROM (
        SELECT l.glukid, r.target_code AS service_code,
               row_number() OVER (PARTITION BY l.glukid ORDER BY (r.company_code <> '*') DESC,
                                  (r.business_unit <> '*') DESC, (r.subsidiary <> '*') DESC,
                                  r.valid_from DESC NULLS LAST, r.line_no DESC) AS rn
        FROM lines l JOIN rules r
          ON r.rule_kind = 'SERVICE' AND r.source_system = 'ERP_GL' AND r.object_account = l.object_account
         AND r.company_code IN (l.company_code, '*') AND r.business_unit IN (l.business_unit, '*')
         AND r.subsidiary IN (l.subsidiary, '*')
         AND (r.valid_from IS NULL OR r.valid_from <= l.transaction_date)
         AND (r.valid_to IS NULL OR r.valid_to >= l.transaction_date)
    ) WHERE rn = 1
),
fx AS (
    SELECT l.glukid, p.rate, p.rate_date
    FROM lines l ASOF LEFT JOIN points p ON l.currency = p.currency AND l.transaction_date >= p.rate_date
),
joined AS (
    SELECT l.*, a.category_code, a.target_nature AS nature, a.sign_multiplier,
           CASE WHEN a.target_nature = 'COST' THEN c.centre_code END AS centre_code,
           CASE WHEN a.target_nature = 'REVENUE' THEN s.service_code END AS service_code,
           CASE WHEN l.currency = 'GBP' THEN 1::DECIMAL(18, 10)
                WHEN f.rate_date IS NOT NULL AND datediff('day', f.rate_date, l.transaction_date) <= 400 THEN f.rate END
               AS fx_rate,
           strftime(l.transaction_date, '%Y-%m') AS period
    FROM lines l
    LEFT JOIN account a USING (glukid) LEFT JOIN centre c USING (glukid) LEFT JOIN service s USING (glukid)
    LEFT JOIN fx f USING (glukid)
),
reasoned AS (
    SELECT *, CASE WHEN category_code IS NULL THEN 'UNMAPPED_ACCOUNT'
                   WHEN fx_rate IS NULL THEN 'FX_RATE_MISSING'
                   WHEN period < '2018-01' OR period > '2025-12' THEN 'PERIOD_NOT_CONFIGURED'
                   WHEN nature = 'COST' AND centre_code IS NULL THEN 'UNMAPPED_COST_CENTRE'
                   WHEN nature = 'REVENUE' AND service_code IS NULL THEN 'UNMAPPED_SERVICE' END AS reason,
              abs(glaa * sign_multiplier)::DECIMAL(18, 4) AS amount_source
    FROM joined
)
SELECT CAST(glukid AS VARCHAR) AS source_row_id,
       CASE WHEN reason IS NOT NULL THEN 'REJECTED' WHEN nature = 'COST' THEN 'ACTUAL' ELSE 'REVENUE' END AS outcome,
       reason, transaction_date,
       period AS period_id,
       category_code, centre_code, service_code, amount_source, currency AS source_currency, fx_rate,
       round(amount_source::DECIMAL(28, 4) * fx_rate, 4)::DECIMAL(18, 4) AS amount_base
FROM reasoned

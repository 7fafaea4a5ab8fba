-- Budget rows as centre cost budgets or service revenue budgets, or rejected with the first failing reason.
WITH rules AS ({{mapping_rule_load}}),
rates AS ({{fx_rate_load}}),
points AS (
    SELECT currency, rate_date, rate FROM (
        SELECT from_currency AS currency, rate_date, rate,
               row_number() OVER (PARTITION BY from_currency, rate_date ORDER BY loaded_at DESC, provider ASC) AS rn
        FROM rates WHERE to_currency = 'GBP' AND from_currency <> 'GBP'
    ) WHERE rn = 1
),
clean AS (
    SELECT upper({{strip:source_system}}) AS source_system, nullif({{strip:source_row_id}}, '') AS source_row_id,
           coalesce({{strip:company_code}}, '') AS company_code, coalesce({{strip:business_unit}}, '') AS business_unit,
           coalesce({{strip:object_account}}, '') AS object_account, coalesce({{strip:subsidiary}}, '') AS subsidiary,
           {{strip:period_id}} AS period_id, try_cast({{strip:amount_source}} AS DECIMAL(18, 4)) AS amount,
           coalesce(nullif(upper({{strip:source_currency}}), ''), 'GBP') AS currency, loaded_at
    FROM budget_lines
),
latest AS (
    SELECT *, CASE WHEN period_ok THEN CAST(period_id || '-01' AS DATE) END AS d,
           row_number() OVER (ORDER BY source_system NULLS FIRST, source_row_id) AS rk FROM (
        SELECT *, coalesce(regexp_matches(period_id, '^\d{4}-(0[1-9]|1[0-2])$')
                           AND period_id BETWEEN '2018-01' AND '2025-12', false) AS period_ok,
               row_number() OVER (PARTITION BY source_system, source_row_id
                                  ORDER BY loaded_at DESC, amount DESC NULLS LAST, company_code NULLS FIRST,
                                           business_unit NULLS FIRST, object_account NULLS FIRST,
                                           subsidiary NULLS FIRST, period_id NULLS FIRST, currency NULLS FIRST) AS rn
        FROM clean WHERE source_row_id IS NOT NULL
    ) WHERE rn = 1
),
account AS (
    SELECT * FROM (
        SELECT l.rk, r.target_code AS category_code, r.target_nature, r.sign_multiplier,
               row_number() OVER (PARTITION BY l.rk ORDER BY (r.company_code <> '*') DESC,
                                  (r.subsidiary <> '*') DESC, r.valid_from DESC NULLS LAST, r.line_no DESC) AS rn
        FROM latest l JOIN rules r
          ON r.rule_kind = 'ACCOUNT' AND r.source_system = 'ERP_GL' AND r.object_account = l.object_account
         AND r.company_code IN (l.company_code, '*') AND r.subsidiary IN (l.subsidiary, '*')
         AND (r.valid_from IS NULL OR r.valid_from <= l.d) AND (r.valid_to IS NULL OR r.valid_to >= l.d)
    ) WHERE rn = 1
),
centre AS (
    SELECT * FROM (
        SELECT l.rk, r.target_code AS centre_code,
               row_number() OVER (PARTITION BY l.rk ORDER BY (r.company_code <> '*') DESC,
                                  r.valid_from DESC NULLS LAST, r.line_no DESC) AS rn
        FROM latest l JOIN rules r
          ON r.rule_kind = 'CENTRE' AND r.source_system = 'ERP_GL' AND r.business_unit = l.business_unit
         AND r.company_code IN (l.company_code, '*')
         AND (r.valid_from IS NULL OR r.valid_from <= l.d) AND (r.valid_to IS NULL OR r.valid_to >= l.d)
    ) WHERE rn = 1
),
service AS (
    SELECT * FROM (
        SELECT l.rk, r.target_code AS service_code,
               row_number() OVER (PARTITION BY l.rk ORDER BY (r.company_code <> '*') DESC,
                                  (r.business_unit <> '*') DESC, (r.subsidiary <> '*') DESC,
                                  r.valid_from DESC NULLS LAST, r.line_no DESC) AS rn
        FROM latest l JOIN rules r
          ON r.rule_kind = 'SERVICE' AND r.source_system = 'ERP_GL' AND r.object_account = l.object_account
         AND r.company_code IN (l.company_code, '*') AND r.business_unit IN (l.business_unit, '*')
         AND r.subsidiary IN (l.subsidiary, '*')
         AND (r.valid_from IS NULL OR r.valid_from <= l.d) AND (r.valid_to IS NULL OR r.valid_to >= l.d)
    ) WHERE rn = 1
),
fx AS (
    SELECT l.rk, p.rate, p.rate_date
    FROM latest l ASOF LEFT JOIN points p ON l.currency = p.currency AND l.d >= p.rate_date
),
joined AS (
    SELECT l.*, a.category_code, a.target_nature AS nature, a.sign_multiplier,
           CASE WHEN a.target_nature = 'COST' THEN c.centre_code END AS centre_code,
           CASE WHEN a.target_nature = 'REVENUE' THEN s.service_code END AS service_code,
           CASE WHEN l.currency = 'GBP' THEN 1::DECIMAL(18, 10)
                WHEN f.rate_date IS NOT NULL AND datediff('day', f.rate_date, l.d) <= 400 THEN f.rate END AS fx_rate
    FROM latest l
    LEFT JOIN account a USING (rk) LEFT JOIN centre c USING (rk) LEFT JOIN service s USING (rk) LEFT JOIN fx f USING (rk)
),
reasoned AS (
    SELECT *, CASE WHEN NOT period_ok THEN 'PERIOD_NOT_CONFIGURED'
                   WHEN amount IS NULL THEN 'INVALID_AMOUNT'
                   WHEN category_code IS NULL OR nature NOT IN ('COST', 'REVENUE') THEN 'UNMAPPED_ACCOUNT'
                   WHEN fx_rate IS NULL THEN 'FX_RATE_MISSING'
                   WHEN nature = 'COST' AND centre_code IS NULL THEN 'UNMAPPED_COST_CENTRE'
                   WHEN nature = 'REVENUE' AND service_code IS NULL THEN 'UNMAPPED_SERVICE' END AS reason
    FROM joined
)
SELECT source_system, source_row_id,
       CASE WHEN reason IS NOT NULL THEN 'REJECTED' WHEN nature = 'COST' THEN 'COST_BUDGET' ELSE 'SERVICE_BUDGET' END
           AS outcome,
       reason, period_id, centre_code,
       CASE WHEN reason IS NOT NULL OR nature = 'COST' THEN category_code END AS category_code, service_code,
       round(abs(amount * sign_multiplier)::DECIMAL(28, 4) * fx_rate, 4)::DECIMAL(18, 4) AS amount_base
FROM reasoned

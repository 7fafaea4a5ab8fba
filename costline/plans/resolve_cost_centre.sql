-- Each distinct (company, business unit, date) of the staged ledger with the centre rule valid that day.
WITH staged AS ({{staged_ledger}}),
rules AS ({{mapping_rule_load}}),
probes AS (SELECT DISTINCT company_code, business_unit, transaction_date FROM staged),
ranked AS (
    SELECT p.*, r.target_code, r.line_no,
           row_number() OVER (PARTITION BY p.company_code, p.business_unit, p.transaction_date
                              ORDER BY (r.company_code <> '*') DESC, r.valid_from DESC NULLS LAST, r.line_no DESC) AS rn
    FROM probes p LEFT JOIN rules r
      ON r.rule_kind = 'CENTRE' AND r.source_system = 'ERP_GL' AND r.business_unit = p.business_unit
     AND r.company_code IN (p.company_code, '*')
     AND (r.valid_from IS NULL OR r.valid_from <= p.transaction_date)
     AND (r.valid_to IS NULL OR r.valid_to >= p.transaction_date)
)
SELECT company_code, business_unit, transaction_date, target_code AS centre_code, line_no AS rule_line_no,
       line_no IS NOT NULL AS matched
FROM ranked WHERE rn = 1

-- Each distinct (company, account, subsidiary, date) of the staged ledger with its category, nature and sign.
WITH staged AS ({{staged_ledger}}),
rules AS ({{mapping_rule_load}}),
probes AS (SELECT DISTINCT company_code, object_account, subsidiary, transaction_date FROM staged),
ranked AS (
    SELECT p.*, r.target_code, r.target_nature, r.sign_multiplier, r.line_no,
           row_number() OVER (PARTITION BY p.company_code, p.object_account, p.subsidiary, p.transaction_date
                              ORDER BY (r.company_code <> '*') DESC, (r.subsidiary <> '*') DESC,
                                       r.valid_from DESC NULLS LAST, r.line_no DESC) AS rn
    FROM probes p LEFT JOIN rules r
      ON r.rule_kind = 'ACCOUNT' AND r.source_system = 'ERP_GL' AND r.object_account = p.object_account
     AND r.company_code IN (p.company_code, '*') AND r.subsidiary IN (p.subsidiary, '*')
     AND (r.valid_from IS NULL OR r.valid_from <= p.transaction_date)
     AND (r.valid_to IS NULL OR r.valid_to >= p.transaction_date)
)
SELECT company_code, object_account, subsidiary, transaction_date, target_code AS category_code, target_nature,
       sign_multiplier, line_no AS rule_line_no, line_no IS NOT NULL AS matched
FROM ranked WHERE rn = 1

-- Canonical actuals lines, the latest version of each line id, tagged with batch 1 and the ledger system.
SELECT 1::BIGINT AS batch_id, 'ERP_GL' AS source_system, source_row_id, company_code, business_unit, object_account,
       subsidiary, transaction_date, amount_source, source_currency, ledger_type, description
FROM (
    SELECT c.*, row_number() OVER (PARTITION BY g.glukid ORDER BY g.glupmj DESC, g.glupmt DESC) AS rn
    FROM gl_lines g, LATERAL (
        SELECT CAST(g.glukid AS VARCHAR) AS source_row_id, coalesce({{strip:g.glco}}, '') AS company_code,
               coalesce({{strip:g.glmcu}}, '') AS business_unit, coalesce({{strip:g.globj}}, '') AS object_account,
               coalesce({{strip:g.glsub}}, '') AS subsidiary,
               (make_date(1900 + g.gldgj // 1000, 1, 1) + to_days(CAST(g.gldgj % 1000 - 1 AS INTEGER)))::DATE
                   AS transaction_date,
               g.glaa::DECIMAL(18, 4) AS amount_source,
               coalesce(nullif(upper({{strip:g.glcrcd}}), ''), 'GBP') AS source_currency,
               coalesce({{strip:g.gllt}}, '') AS ledger_type, coalesce({{strip:g.glexa}}, '') AS description
    ) c
    WHERE g.gldgj > 0 AND {{strip:g.gllt}} = 'AA'
)
WHERE rn = 1

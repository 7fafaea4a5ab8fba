-- The twelve canonical columns of every dated ledger row.
SELECT CAST(glukid AS VARCHAR) AS source_row_id, coalesce({{strip:glco}}, '') AS company_code,
       CAST(gldoc AS VARCHAR) AS document_number, coalesce({{strip:gldct}}, '') AS document_type,
       coalesce({{strip:glmcu}}, '') AS business_unit, coalesce({{strip:globj}}, '') AS object_account,
       coalesce({{strip:glsub}}, '') AS subsidiary,
       (make_date(1900 + gldgj // 1000, 1, 1) + to_days(CAST(gldgj % 1000 - 1 AS INTEGER)))::DATE AS transaction_date,
       glaa::DECIMAL(18, 4) AS amount_source, coalesce(nullif(upper({{strip:glcrcd}}), ''), 'GBP') AS source_currency,
       coalesce({{strip:gllt}}, '') AS ledger_type, coalesce({{strip:glexa}}, '') AS description
FROM gl_lines WHERE gldgj > 0

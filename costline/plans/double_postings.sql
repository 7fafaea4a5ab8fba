-- Staged lines with an alike line at most 30 days before them.
WITH lines AS (
  SELECT *, CAST(source_row_id AS bigint) AS line_id FROM ({{staged_ledger}})
  WHERE transaction_date IS NOT NULL AND amount_source <> 0
), paired AS (
  SELECT *, lag(source_row_id) OVER alike AS earlier_row_id, lag(transaction_date) OVER alike AS earlier_date
  FROM lines
  WINDOW alike AS (PARTITION BY company_code, business_unit, object_account, subsidiary, amount_source, source_currency
                   ORDER BY transaction_date, line_id)
)
SELECT source_row_id, earlier_row_id, transaction_date, CAST(transaction_date - earlier_date AS int) AS days_apart,
       company_code, business_unit, object_account, amount_source, source_currency
FROM paired WHERE transaction_date - earlier_date <= 30

-- Currencies with a rate to GBP, plus GBP itself.
WITH rates AS ({{fx_rate_load}})
SELECT DISTINCT currency FROM (SELECT from_currency AS currency FROM rates WHERE to_currency = 'GBP' UNION ALL SELECT 'GBP')

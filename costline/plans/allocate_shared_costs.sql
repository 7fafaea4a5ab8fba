-- Phase 1: each shared centre's monthly cost times each rule's exact fraction, rounded to 4 decimals.
WITH ssc AS ({{shared_service_costs}}),
rules AS (SELECT DISTINCT source_code, destination_code, driver_code, allocation_pct FROM allocation_rules WHERE phase = 1)
SELECT r.source_code AS source_ssc, r.destination_code AS destination_occ, s.period_id, r.driver_code,
       r.allocation_pct, s.ssc_cost AS source_ssc_cost,
       round(s.ssc_cost * (r.allocation_pct / 100)::DECIMAL(9, 6), 4)::DECIMAL(28, 4) AS allocated_indirect_cost,
       'GBP' AS currency_code
FROM ssc s JOIN rules r ON r.source_code = s.ssc_code

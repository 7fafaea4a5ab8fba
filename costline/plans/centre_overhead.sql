-- Shared cost received by each operational centre per month.
WITH p1 AS ({{allocate_shared_costs}})
SELECT destination_occ AS centre_code, period_id, sum(allocated_indirect_cost)::DECIMAL(28, 4) AS allocated_ssc_cost
FROM p1 GROUP BY 1, 2

-- Direct, indirect and total cost attributed to each service per month.
WITH p2 AS ({{allocate_to_services}})
SELECT destination_psl AS service_code, period_id, sum(direct_allocated_cost)::DECIMAL(28, 4) AS direct_allocated_cost,
       sum(indirect_allocated_cost)::DECIMAL(28, 4) AS indirect_allocated_cost,
       sum(total_allocated_cost)::DECIMAL(28, 4) AS total_attributed_cost
FROM p2 GROUP BY 1, 2

-- 2024 revenue from extract revenue facts, cost of the selected services only, net and service count.
WITH rev AS ({{_revenue_facts}}),
ind AS ({{preallocated_service_indicators}}),
sel AS (SELECT * FROM rev WHERE reporting_year = 2024),
cost AS (SELECT coalesce(sum(total_attributed_cost), 0)::DECIMAL(28, 4) AS cost FROM ind
         WHERE substr(period_id, 1, 4) = '2024' AND service_code IN (SELECT service_code FROM sel)),
head AS (SELECT sum(amount_base)::DECIMAL(28, 4) AS revenue, count(DISTINCT service_code) AS services, count(*) AS n
         FROM sel)
SELECT h.revenue, c.cost, (h.revenue - c.cost)::DECIMAL(28, 4) AS net, h.services
FROM head h, cost c WHERE h.n > 0

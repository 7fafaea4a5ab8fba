-- Number of current alerts per severity.
WITH centre AS ({{centre_alerts}}),
service AS ({{service_alerts}})
SELECT severity, count(*) AS alerts
FROM (SELECT severity FROM centre UNION ALL SELECT severity FROM service)
GROUP BY 1

-- The ten services with the most 2024 revenue.
WITH s AS ({{service_summary}})
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY actual_revenue DESC NULLS LAST, service_code) AS INTEGER) AS rank,
           service_code, service_name, actual_revenue
    FROM s
) WHERE rank <= 10

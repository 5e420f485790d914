-- Distinct updates and orders per hour of status time and status.
WITH u AS (SELECT DISTINCT ON (update_id) * FROM order_updates)
SELECT DATE_TRUNC('hour', status_timestamp) AS window_start, order_status,
       COUNT(*)::BIGINT AS updates, COUNT(DISTINCT order_id)::BIGINT AS orders
FROM u GROUP BY 1, 2

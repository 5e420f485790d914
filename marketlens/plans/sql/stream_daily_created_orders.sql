-- Orders and updates with status 'created' per status date.
WITH u AS (SELECT DISTINCT ON (update_id) * FROM order_updates)
SELECT status_timestamp::DATE AS status_date, COUNT(DISTINCT order_id)::BIGINT AS created_orders,
       COUNT(*)::BIGINT AS updates
FROM u WHERE order_status = 'created' GROUP BY 1

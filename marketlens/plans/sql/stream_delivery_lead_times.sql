-- Order-to-door lead time from the first 'created' and first 'delivered' update.
WITH u AS (SELECT DISTINCT ON (update_id) * FROM order_updates),
o AS (
    SELECT order_id, MIN(status_timestamp) FILTER (WHERE order_status = 'created') AS created_at,
           MIN(status_timestamp) FILTER (WHERE order_status = 'delivered') AS delivered_at
    FROM u GROUP BY 1
)
SELECT order_id, created_at, delivered_at, DATEDIFF('day', created_at::DATE, delivered_at::DATE)::BIGINT AS lead_days
FROM o WHERE created_at IS NOT NULL AND delivered_at IS NOT NULL

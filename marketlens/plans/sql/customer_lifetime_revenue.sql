-- Per person: billable orders, revenue, first and last purchase, average order value.
WITH o AS (
    SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp FROM order_headers
    WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
),
r AS (SELECT order_id, SUM(price + freight_value) AS rev FROM order_items GROUP BY order_id),
p AS (
    SELECT c.customer_unique_id, COUNT(DISTINCT o.order_id) AS orders, COALESCE(SUM(r.rev), 0) AS revenue,
           MIN(o.order_purchase_timestamp) AS first_purchase, MAX(o.order_purchase_timestamp) AS last_purchase
    FROM o JOIN customers c ON o.customer_id = c.customer_id LEFT JOIN r ON o.order_id = r.order_id
    GROUP BY 1
)
SELECT customer_unique_id, orders::BIGINT AS orders, revenue::DOUBLE AS revenue, first_purchase, last_purchase,
       revenue::DOUBLE / orders AS avg_order_value
FROM p

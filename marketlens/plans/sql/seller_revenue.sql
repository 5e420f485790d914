-- Billable orders and revenue per seller id (NULL and unknown ids included).
SELECT i.seller_id, COUNT(DISTINCT i.order_id)::BIGINT AS total_orders,
       SUM(i.price + i.freight_value)::DOUBLE AS total_revenue
FROM order_items i JOIN order_headers o ON i.order_id = o.order_id
WHERE o.order_status IS NOT NULL AND o.order_status NOT IN ('canceled', 'unavailable')
GROUP BY i.seller_id
